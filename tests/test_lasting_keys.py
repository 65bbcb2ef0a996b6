"""A later load keeps the keys of rows it already holds, and equals a load into an empty model otherwise."""

from __future__ import annotations

from pyspark.sql import functions as F

from carepulse.operators import lasting_keys, quality
from carepulse.operators.model import MODEL_TABLES, ClinicalModel
from carepulse.plans import pipeline
from carepulse.sources.raw import RawExtracts

EXTRACTS = ("patients", "organizations", "providers", "encounters", "conditions", "procedures", "medications", "payers", "payer_transitions")


def keyed(model):
    """All rows of all tables, surrogate keys included."""
    return {name: sorted(map(str, df.collect())) for name, df in model.tables().items()}


def test_keys_last_over_three_loads(spark, data_root, scratch):
    source, earlier = f"{data_root}/sf0.001", f"{scratch}/earlier"
    extracts = RawExtracts(spark, source)
    for name in EXTRACTS:
        rows = extracts.read(name)
        if name == "encounters":
            rows = rows.where("start < '2018'")
        if name == "conditions":  # exact copies, of which the later delivery has more
            rows = rows.where(F.xxhash64("code") % 3 != 0).distinct()
        rows.write.parquet(RawExtracts(spark, earlier).path(name))
    first, second, third = (pipeline.load_model(spark, folder, f"{scratch}/model", keep_keys=True).model for folder in (earlier, source, source))
    report = {r.table_name: r for r in lasting_keys.compare_keys(first, second).collect()}
    assert len(report) == 10 and all(r.kept_keys == r.rows_before and r.lost_keys == 0 for r in report.values())
    assert report["encounters"].rows_after > report["encounters"].rows_before > 0 and report["conditions"].rows_after > report["conditions"].rows_before
    assert keyed(second) == keyed(third)
    fresh = pipeline.load_model(spark, source, f"{scratch}/fresh").model
    assert all(r.differing_rows == 0 for r in quality.compare_models(second, fresh).collect())
    for child, parent, source_key, link in (("conditions", "encounters", "encounter_source_id", "encounter_id"), ("encounters", "patients", "patient_source_id", "patient_id"),
                                            ("providers", "organizations", "org_source_id", "organization_id")):
        key = quality.MODEL_KEYS[parent]
        parents = {r[0]: r[1] for r in second.tables()[parent].select(source_key, key).collect()}
        links = second.tables()[child].select(source_key, link).collect()
        assert all(r[1] == parents.get(r[0]) for r in links) and any(r[1] for r in links)


def test_keys_of_rows_that_are_gone_are_not_given_again(spark):
    """Key 9 was given to a row that no load has any more."""
    rows = spark.createDataFrame([("a",), ("b",), ("c",), ("d",)], "id string")
    known = spark.createDataFrame([("b", 7), ("d", 2), ("gone", 1)], "id string, _key long")
    assert {r.id: r["_key"] for r in lasting_keys._keys(rows, known, ["id"], 9).collect()} == {"a": 10, "b": 7, "c": 11, "d": 2}


def parents(spark):
    return (spark.createDataFrame([("p", 1), ("r", 2)], "patient_source_id string, patient_id long"),
            spark.createDataFrame([("e", 4)], "encounter_source_id string, encounter_id long"))


def conditions(spark, keys, rows):
    """(encounter_source_id, patient_id, encounter_id, code, key) of the rows, and the table with their keys."""
    linked = keys.linked("conditions", spark.createDataFrame(rows, "patient string, encounter string, code string, description string"), *parents(spark))
    table = keys.children("conditions", linked.select("encounter_source_id", "patient_id", "encounter_id", "code", "source_row", "_copy"), "condition_id")
    return sorted((tuple(r[c] for c in ("encounter_source_id", "patient_id", "encounter_id", "code", "condition_id")) for r in table.collect()), key=str), table


def test_repeated_rows_keep_as_many_keys_as_there_are_rows(spark):
    flu, cold, cough = ("p", "e", "flu", "Flu"), ("r", "gone", "cold", "Cold"), ("p", None, "cough", "Cough")
    unknown, nameless = ("q", "e", "flu", "Flu"), ("p", "e", "flu", None)
    found, table = conditions(spark, lasting_keys.LastingKeys(), [flu, flu, flu, cold, unknown, nameless])
    assert [r[:4] for r in found] == [("e", 1, 4, "flu")] * 3 + [(None, 2, None, "cold")] and {r[4] for r in found} == {1, 2, 3, 4}
    flus, colds = sorted(r[4] for r in found if r[3] == "flu"), [r[4] for r in found if r[3] == "cold"]
    later = lasting_keys.LastingKeys(ClinicalModel(**dict.fromkeys(MODEL_TABLES, table)), dict.fromkeys(MODEL_TABLES, 9))
    found, _ = conditions(spark, later, [flu, flu, cold, cold, cough])
    keys = {code: sorted(r[4] for r in found if r[3] == code) for code in ("flu", "cold", "cough")}
    assert keys["flu"] == flus[:2] and keys["cold"][0] == colds[0] and sorted(keys["cold"][1:] + keys["cough"]) == [10, 11]


def test_whole_rows_are_shuffled_once(spark):
    """Links and keys come to the rows, however many parents there are."""
    table = spark.createDataFrame([((1, 2), 3)], "source_row struct<a: long, b: long>, condition_id long")
    staged = spark.createDataFrame([("p", "e", "flu", "Flu")], "patient string, encounter string, code string, description string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        keys = lasting_keys.LastingKeys(ClinicalModel(**dict.fromkeys(MODEL_TABLES, table)), dict.fromkeys(MODEL_TABLES, 3))
        plan = keys.linked("conditions", staged, *parents(spark))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    by_row = [line for line in plan.splitlines() if "Exchange hashpartitioning(_a#" in line]
    # By row: the rows, their known keys and two links.  By id, for either link: ids and parents.
    assert len(by_row) == 4 and plan.count("Exchange") == 8


def test_last_keys_never_fall(spark):
    table = spark.createDataFrame([(i, i, i, i, i, i, i, i, i, i) for i in (3, 5)], ", ".join(f"{key} long" for key in quality.MODEL_KEYS.values()))
    model = ClinicalModel(**dict.fromkeys(MODEL_TABLES, table))
    assert lasting_keys.last_keys(model, {"patients": 8, "payers": 4}) == dict.fromkeys(MODEL_TABLES, 5) | {"patients": 8}
