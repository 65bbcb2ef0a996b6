"""Exported bundles hold every row of a patient's history once, and only elements that have a value."""

from __future__ import annotations

import json
from collections import Counter
from decimal import Decimal

import pytest
from carepulse.plans import jobs
from carepulse.plans.inputs import StagedExtracts, output_root

STAGED = ["observations", "allergies", "immunizations", "careplans", "devices", "imaging_studies"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def exported(request, spark, data_root):
    folder = f"{data_root}/{request.param}"
    rows = jobs.export_fhir_bundles(spark, folder).collect()
    bundles = {r["_id"]: json.loads(r.bundle, parse_float=Decimal) for r in rows}
    return folder, rows, bundles


def values(node):
    """Every object, list and plain value below a node."""
    yield node
    for child in node.values() if isinstance(node, dict) else node if isinstance(node, list) else ():
        yield from values(child)


def resources(bundle, kind):
    return [e["resource"] for e in bundle["entry"] if e["resource"]["resourceType"] == kind]


def test_references_resolve_and_nothing_is_empty(exported):
    for bundle in exported[2].values():
        urls = [e["fullUrl"] for e in bundle["entry"]]
        assert len(set(urls)) == len(urls) and len(resources(bundle, "Patient")) == 1
        for node in values(bundle):
            assert node not in (None, "", {}, [])
            if isinstance(node, dict) and "reference" in node:
                assert node["reference"] in urls


def test_observed_values_are_unchanged(spark, exported):
    folder, _, bundles = exported
    source = StagedExtracts(spark, folder)["observations"].collect()
    plain = lambda v: Decimal(v) if v.replace(".", "", 1).replace("-", "", 1).isdigit() else v
    expected = Counter((r.patient, r.code, plain(r.value) if r.type != "text" else r.value) for r in source if r.patient in bundles and r.value)
    got = Counter()
    for patient, bundle in bundles.items():
        for o in resources(bundle, "Observation"):
            value = o["valueQuantity"]["value"] if "valueQuantity" in o else o.get("valueString")
            if value is not None:
                got[patient, o["code"]["coding"][0]["code"], value] += 1
    assert got == expected and got


def test_files_hold_the_same_bundles(spark, exported):
    files = spark.read.text(f"{output_root(spark)}/exchange/ndjson/*")
    assert {r.bundle for r in exported[1]} <= {r.value for r in files.collect()}


def test_files_are_compressed(spark, exported):
    assert all(f.endswith(".txt.gz") for f in spark.read.text(f"{output_root(spark)}/exchange/ndjson/*").inputFiles())
