"""Patients active in the last hours of the event feed, kept current with keyed state and timers.

The state of a patient holds the recent events and one timer, set for when the oldest of them leaves the span.
So patients leave the list when their time is up, without an event of their own.  Time is that of the events: the
watermark trails the latest one by the span, which also drops events that arrive too old to count.  It has
milliseconds, so events count as if they had happened at the start of theirs.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from carepulse.session import RECOMMENDED_CONF
from carepulse.streaming import live

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"

#: The events of one patient are spread over this many states, so that a busy one fills no single task.
PARTS = 8
RECENT = "ids array<bigint>, times array<bigint>"
TOTALS = "patient string, part int, last_activity timestamp, events bigint"


class RecentEvents(StatefulProcessor):
    """Recent events by id, so that a replay changes nothing; emits the totals of a key whenever they change."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("recent", RECENT)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        events = self._known()
        for batch in rows:
            events |= zip(batch["event_id"].tolist(), batch["micros"].tolist(), strict=True)
        yield self._kept(key, events, timerValues)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield self._kept(key, self._known(), timerValues)

    def close(self) -> None:
        pass

    def _known(self) -> dict[int, int]:
        return dict(zip(*self.state.get(), strict=True)) if self.state.exists() else {}

    def _kept(self, key, events: dict[int, int], timer_values) -> pd.DataFrame:
        end = timer_values.getCurrentWatermarkInMs()
        events = {i: at for i, at in events.items() if at // 1000 > end}
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        if events:
            self.state.update((list(events), list(events.values())))
            # A timer fires when the watermark has passed it.
            self.handle.registerTimer(min(events.values()) // 1000 - 1)
        else:
            self.state.clear()
        latest = pd.Timestamp(max(events.values()), unit="us") if events else pd.NaT
        return pd.DataFrame({"patient": [key[0]], "part": [key[1]], "last_activity": pd.Series([latest], dtype="datetime64[us]"), "events": [len(events)]})


def recent_activity(events: DataFrame, span: str = "24 hours") -> DataFrame:
    """A stream of the current totals of each patient whose recent events changed, in ``PARTS`` parts."""
    rows = events.withWatermark("ts", span).select(
        "patient", F.pmod(F.xxhash64("event_id"), F.lit(PARTS)).cast("int").alias("part"), "event_id", F.unix_micros("ts").alias("micros"), "ts")
    return rows.groupBy("patient", "part").transformWithStateInPandas(
        statefulProcessor=RecentEvents(), outputStructType=TOTALS, outputMode="Update", timeMode="EventTime")


@contextmanager
def _rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their state in RocksDB, the only store with timers; the session's own choice stays."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, RECOMMENDED_CONF[STATE_STORE])
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def run_activity(spark: SparkSession, events: DataFrame, root: str) -> DataFrame:
    """The active patients of a stream of events once the present ones are processed."""
    with _rocksdb_state(spark):
        query, handle = live.run_counter(spark, "live_active_patients", recent_activity(events), ["patient", "part"], root)
    handle.awaitTermination()
    return active_patients(query.totals())


def active_patients(totals: DataFrame) -> DataFrame:
    """(patient, last_activity, events) of the patients who still have recent events."""
    return totals.where("events > 0").groupBy("patient").agg(F.max("last_activity").alias("last_activity"), F.sum("events").alias("events"))
