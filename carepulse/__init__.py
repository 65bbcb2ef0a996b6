"""carepulse: electronic health record analytics as Spark jobs.

Raw extracts are staged into typed tables, loaded into a ten-table clinical
model, folded into one nested record per patient, and summarised into
operational reports, population analytics, dashboard snapshots and live
counters.  Every operator is a DataFrame -> DataFrame transformation built
from Spark's own expressions, so Catalyst prunes, pushes down and plans the
shuffles.
"""

__version__ = "0.1.0"
