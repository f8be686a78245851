"""Insert-only loads, feature refresh and the versioned store."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from clinark.operators import quality
from clinark.operators.facts import star_join
from clinark.operators.joins import new_rows
from clinark.plans import loads, warehouse
from clinark.plans.sql import run_query
from clinark.plans.warehouse import Warehouse, build_warehouse, load_delivery, refresh_features
from clinark.sources.extracts import EXTRACT_SCHEMAS, OTHER_SCHEMAS
from clinark.sources.store import TableStore, list_children
from clinark.streaming.encounters import run_encounter_stream

T = dt.datetime


def _frame(spark, name, rows):
    schema = EXTRACT_SCHEMAS.get(name) or OTHER_SCHEMAS[name]
    return spark.createDataFrame(rows, schema)


def _encounter(eid, patient, start, stop, cls="inpatient"):
    return (eid, start, stop, patient, "o1", "v1", "y1", cls, "100", "Visit", 10.0, 20.0, 5.0, None, None)


def _small_sources(spark):
    # Made-up extracts: two patients, three visits and one diagnosis.
    patients = _frame(spark, "patients", [("p1", dt.date(1950, 1, 1), "F", "white", "nonhispanic"),
                                          ("p2", dt.date(1960, 5, 5), "M", "black", "hispanic")])
    encounters = _frame(spark, "encounters", [
        _encounter("e1", "p1", T(2017, 1, 1, 8), T(2017, 1, 3, 9)),
        _encounter("e2", "p1", T(2017, 6, 1, 8), T(2017, 6, 1, 9)),
        _encounter("e3", "p2", T(2017, 2, 1, 8), T(2017, 2, 2, 9), cls="emergency"),
        _encounter("e9", "nobody", T(2017, 2, 1, 8), T(2017, 2, 2, 9))])
    conditions = _frame(spark, "conditions", [(dt.date(2017, 1, 1), None, "p1", "e1", "E11", "Diabetes")])
    empty_events = [(T(2017, 1, 1), None, "p1", "e1", "500", "Surgery")]
    return {"patients": patients, "encounters": encounters, "conditions": conditions,
            "medications": _frame(spark, "medications", empty_events),
            "procedures": _frame(spark, "procedures", empty_events)}


def test_increment_is_insert_only_and_flips_late_label(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="wh-"))
    counts = {r.table_name: r.row_count for r in build_warehouse(spark, _small_sources(spark), store).collect()}
    assert counts["encounter_dim"] == 3 and counts["encounter_fact"] == 3
    wh = Warehouse(store)
    before = {r.encounter_id: r.encounter_key for r in wh.table("encounter_dim").collect()}
    # A later delivery: a new visit 10 days after e1 ended, a changed copy of e2,
    # a visit of an unknown patient and a new id delivered in two versions.
    delivery = _frame(spark, "encounter_updates", [
        _encounter("e4", "p1", T(2017, 1, 13, 8), T(2017, 1, 13, 9), cls="urgentcare"),
        _encounter("e2", "p1", T(2017, 6, 1, 8), T(2017, 6, 9, 9)),
        _encounter("e5", "ghost", T(2017, 1, 13, 8), None),
        _encounter("e6", "p2", T(2017, 3, 1, 8), None),
        _encounter("e6", "p2", T(2017, 3, 1, 8), T(2017, 3, 2, 8))])
    added = load_delivery(spark, wh, {"encounters": delivery})
    after = {r.encounter_id: (r.encounter_key, r.end_date) for r in wh.table("encounter_dim").collect()}
    assert {k: v[0] for k, v in after.items() if k in before} == before
    assert after["e2"][1] == dt.date(2017, 6, 1)
    assert set(after) == {"e1", "e2", "e3", "e4"} and after["e4"][0] == 4
    assert added["encounter_dim"] == 1 and added["conflicting_ids"] == 1
    classes = {r.description: r.encounter_class_key for r in wh.table("encounter_class_dim").collect()}
    assert classes["urgentcare"] == 3
    again = load_delivery(spark, wh, {"encounters": delivery})
    assert again["encounter_dim"] == 0 and wh.table("encounter_dim").count() == 4
    refreshed = {r.encounter_key: r.readmitted for r in refresh_features(spark, wh).collect()}
    assert refreshed[before["e1"]] is True and len(refreshed) == 4


def test_staged_versions_are_invisible_until_commit_and_forks_are_isolated(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="st-"))
    store.replace("l", "t", spark.range(3))
    staged = store.stage("l", "t", spark.range(10))
    assert store.read("l", "t").count() == 3
    store.commit(staged)
    assert store.read("l", "t").count() == 10
    fork = store.fork(tempfile.mkdtemp(prefix="fk-"))
    fork.append("l", "t", spark.range(2))
    assert fork.read("l", "t").count() == 12 and store.read("l", "t").count() == 10


def test_publish_checks_catch_repeated_keys_and_dangling_references(spark):
    from clinark.plans.warehouse import validate

    store = TableStore(spark, tempfile.mkdtemp(prefix="wh-"))
    build_warehouse(spark, _small_sources(spark), store)
    tables = Warehouse(store).tables()
    assert validate(tables) == {"unique": 0, "not_null": 0, "references": 0}
    broken = dict(tables)
    broken["patient_dim"] = tables["patient_dim"].unionByName(tables["patient_dim"].limit(1))
    broken["diagnosis_fact"] = tables["diagnosis_fact"].withColumn("encounter_key", F.lit(999).cast("bigint"))
    problems = validate(broken)
    assert problems["unique"] >= 2 and problems["references"] == 1 and problems["not_null"] == 0


def _second_sources(spark):
    # Made-up later delivery: all of the first one, a new patient whose visit was delivered before, and new events.
    first = _small_sources(spark)
    day = T(2018, 3, 1)
    late = {
        "patients": [("nobody", dt.date(1970, 1, 1), "x", "white", None), ("p1", dt.date(1951, 1, 1), "F", "white", "nonhispanic"),
                     ("p4", None, "F", None, None), ("p4", None, "M", None, None)],
        "encounters": [_encounter("e4", "p2", T(2017, 2, 12, 8), T(2017, 2, 12, 9), cls="urgentcare")],
        "conditions": [(dt.date(2018, 3, 1), None, "p1", "e1", "E11", "Diabetes"),
                       (dt.date(2018, 3, 1), None, "p2", "e4", "I10", "Hypertension")],
        "medications": [(day, None, "p1", "e1", "500", "Surgery")],
        "procedures": [(day, None, "nobody", "e9", "400", "Biopsy"), (day, day, "nobody", "e9", "400", "Biopsy")],
    }
    return {name: df.unionByName(_frame(spark, name, late[name])) for name, df in first.items()}


def test_later_delivery_of_all_extracts_only_adds_rows(spark):
    path = tempfile.mkdtemp(prefix="deliveries-")
    rows = loads.load_deliveries(spark, [_small_sources(spark), _second_sources(spark)], path).collect()
    found = {(r.table_name, r.row_key): (r.patient_id, r.encounter_id, r.code, r.delivery) for r in rows}
    assert len(found) == len(rows)
    assert found == {
        ("patient_dim", 1): ("p1", None, None, 1), ("patient_dim", 2): ("p2", None, None, 1),
        ("patient_dim", 3): ("nobody", None, None, 2),
        ("encounter_dim", 1): ("p1", "e1", None, 1), ("encounter_dim", 2): ("p1", "e2", None, 1),
        ("encounter_dim", 3): ("p2", "e3", None, 1), ("encounter_dim", 4): ("p2", "e4", None, 2),
        ("encounter_dim", 5): ("nobody", "e9", None, 2),
        ("diagnosis_fact", 1): ("p1", "e1", "E11", 1), ("diagnosis_fact", 2): ("p2", "e4", "I10", 2),
        ("medication_fact", 1): ("p1", "e1", "500", 1), ("procedure_fact", 1): ("p1", "e1", "500", 1),
        ("procedure_fact", 2): ("nobody", "e9", "400", 2), ("procedure_fact", 3): ("nobody", "e9", "400", 2)}
    saved = loads.open_warehouse(spark, path)
    assert [r.id for r in saved.quarantine().collect()] == ["p4"]
    labels = {r.encounter_key: r.readmitted for r in saved.table("encounter_fact").collect()}
    assert labels == {1: False, 2: False, 3: True, 4: False, 5: False}
    assert set(load_delivery(spark, saved, _second_sources(spark)).values()) == {0}


def test_key_checks_count_nulls_without_a_shuffle_by_value(spark):
    table = spark.createDataFrame([(1, "a"), (None, "a"), (3, None)], "key int, code string")
    nulls = quality.check_not_null({"t": table}, [("t", "key"), ("t", "code")])
    assert {tuple(r) for r in nulls.collect()} == {("t", "key", 1), ("t", "code", 1)}
    assert "hashpartitioning" not in nulls._jdf.queryExecution().executedPlan().toString()
    repeated = quality.check_unique({"t": table}, [("t", "key"), ("t", "code")]).collect()
    assert [tuple(r) for r in repeated] == [("t", "code", "a", 2)]


def test_id_held_out_earlier_loads_once_a_delivery_has_one_version(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="wh-"))
    sources = _small_sources(spark)
    disputed = _frame(spark, "encounters", [_encounter("e7", "p2", T(2017, 5, 1, 8), None), _encounter("e7", "p2", T(2017, 5, 2, 8), None)])
    build_warehouse(spark, sources | {"encounters": sources["encounters"].unionByName(disputed)}, store)
    wh = Warehouse(store)
    assert wh.table("encounter_dim").where("encounter_id = 'e7'").isEmpty()
    settled = _frame(spark, "encounters", [_encounter("e7", "p2", T(2017, 5, 2, 8), None)])
    assert load_delivery(spark, wh, {"encounters": settled})["encounter_dim"] == 1
    assert [r.id for r in wh.quarantine().collect()] == ["e7"]


def test_loaded_rows_stay_where_they_lie(spark):
    loaded = spark.createDataFrame([(i, i % 7) for i in range(1000)], "encounter_key bigint, code_key int")
    path = tempfile.mkdtemp(prefix="loaded-") + "/t"
    loaded.write.parquet(path)
    delivery = spark.createDataFrame([(5, 5), (5, 6), (2000, 1)], "encounter_key bigint, code_key int")
    rows = new_rows(delivery, spark.read.parquet(path), ["encounter_key", "code_key"])
    assert sorted(map(tuple, rows.collect())) == [(5, 6), (2000, 1)]
    plan = rows._jdf.queryExecution().sparkPlan().toString()
    scan = plan.index(path)  # operators above a scan come before it in the text
    assert "LeftSemi" in plan[:scan].splitlines()[-3] + plan[:scan].splitlines()[-2] + plan[:scan].splitlines()[-4]


def test_refresh_computes_only_what_a_delivery_touches(spark, monkeypatch):
    store = TableStore(spark, tempfile.mkdtemp(prefix="wh-"))
    build_warehouse(spark, _small_sources(spark), store)
    wh = Warehouse(store)
    seen = []
    whole = warehouse.build_feature_table

    def watched(tables, rows=None):
        seen.append({r.encounter_key for r in tables["encounter_dim"].collect()})
        return whole(tables, rows)

    monkeypatch.setattr(warehouse, "build_feature_table", watched)
    refresh_features(spark, wh)
    event = _frame(spark, "conditions", [(dt.date(2018, 3, 1), None, "p2", "e3", "I10", "Hypertension")])
    visit = _frame(spark, "encounters", [_encounter("e4", "p1", T(2017, 1, 13, 8), None)])
    for delivery, touched in (({"conditions": event}, {3}), ({"encounters": visit}, {1, 2, 4}), ({"encounters": visit}, set())):
        load_delivery(spark, wh, delivery)
        refreshed = refresh_features(spark, wh)
        assert seen.pop() == touched
        assert sorted(map(tuple, refreshed.collect())) == sorted(map(tuple, whole(wh.tables()).collect()))


def test_query_parameters_are_values_never_sql(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="wh-"))
    sources = _small_sources(spark)
    odd = "it's \"x\"; -- :name"
    visits = sources["encounters"].unionByName(_frame(spark, "encounters", [_encounter("e8", "p2", T(2017, 9, 1), None, cls=odd)]))
    build_warehouse(spark, sources | {"encounters": visits}, store)
    sql = ("SELECT e.encounter_id FROM encounter_dim e JOIN encounter_class_dim c USING (encounter_class_key) "
           "WHERE c.description = :name")
    assert [r[0] for r in run_query(spark, Warehouse(store), sql, {"name": odd}).collect()] == ["e8"]
    assert run_query(spark, Warehouse(store), sql, {"name": "' OR '1' = '1"}).isEmpty()


def test_small_files_of_a_stream_are_loaded_together(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    store = TableStore(spark, f"{root}/warehouse")
    build_warehouse(spark, _small_sources(spark), store)
    # Made-up deliveries: two new visits and a known one, each in a file of its own.
    for eid, day in (("e4", 4), ("e5", 5), ("e1", 6)):
        _frame(spark, "encounter_updates", [_encounter(eid, "p2", T(2018, 1, day, 8), T(2018, 1, day, 9))]).coalesce(1) \
            .write.mode("append").parquet(f"{root}/updates")
    loaded = run_encounter_stream(spark, f"{root}/updates", Warehouse(store), f"{root}/checkpoint")
    assert {r.encounter_id: r.encounter_key for r in loaded.collect()} == {"e1": 1, "e2": 2, "e3": 3, "e4": 4, "e5": 5}
    assert [n for n in list_children(spark, f"{root}/checkpoint/commits") if n.isdigit()] == ["0"]


def test_events_are_numbered_by_their_ids_without_shuffling_them_twice(spark):
    sources = _small_sources(spark)
    # Made-up events: repeats, a patient other than the visit's, and a code that is the name of the unknown member.
    rows = [(T(2017, 1, day), None, p, e, code, code) for e in ("e3", "e1", "e2") for p in ("p2", "p1")
            for code in ("b", "Unknown", "A") for day in (2, 1, 2)]
    sources["procedures"] = _frame(spark, "procedures", rows).repartition(4)
    store = TableStore(spark, tempfile.mkdtemp(prefix="numbered-"))
    build_warehouse(spark, sources, store)
    wh = Warehouse(store)
    named = star_join("procedure_fact", wh.table("procedure_fact"), wh.table("encounter_dim"), wh.table("patient_dim"),
                      wh.table("procedure_dim")).orderBy("procedure_fact_key").collect()
    assert [r.procedure_fact_key for r in named] == list(range(1, 37))
    got = [(r.encounter_id, r.code, r.patient_id, r.procedure_start_date.day) for r in named]
    assert got == sorted({(e, code, p, start.day) for start, _, p, e, code, _ in rows})
