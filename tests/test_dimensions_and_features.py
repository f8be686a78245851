"""Lookups, dimensions, facts and features on hand-made rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from clinark.functions.columns import age_years
from clinark.operators.dimensions import build_patient_dim, conflicting_ids, PATIENT_ROW
from clinark.operators.features import diagnosis_features, medication_features, procedure_features
from clinark.operators.lookups import build_lookups

D = dt.date
PATIENT_SCHEMA = "id string, birthdate date, gender string, race string, ethnicity string"


def test_label_lookup_keys_are_stable_across_loads(spark):
    first = spark.createDataFrame([("p1", None, "M", None, None)], PATIENT_SCHEMA)
    second = spark.createDataFrame([("p2", None, "F", None, None), ("p3", None, "M", None, None)], PATIENT_SCHEMA)
    built = build_lookups({"patients": first}, names=("gender_dim",))["gender_dim"]
    extended = build_lookups({"patients": second}, existing={"gender_dim": built}, names=("gender_dim",))
    got = {r.description: r.gender_key for r in extended["gender_dim"].collect()}
    assert got == {"Unknown": 0, "M": 1, "F": 2}


def test_code_lookup_takes_smallest_description_and_class_filter(spark):
    meds = spark.createDataFrame([("b", "100"), ("a", "100"), (None, "200"), ("x", None)],
                                 "description string, code string")
    enc = spark.createDataFrame([("c1", "Visit", "wellness"), ("c2", "Seen", None)],
                                "code string, description string, encounterclass string")
    built = build_lookups({"medications": meds.withColumn("x", F.lit(1)),
                           "encounters": enc.withColumn("reasoncode", F.lit(None).cast("string"))
                           .withColumn("reasondescription", F.lit(None).cast("string"))},
                          names=("medication_dim", "encounter_code_dim"))
    meds_dim = {r.code: (r.medication_key, r.description) for r in built["medication_dim"].collect()}
    assert meds_dim == {"Unknown": (0, "Unknown"), "100": (1, "a"), "200": (2, None)}
    codes = {r.code for r in built["encounter_code_dim"].collect()}
    assert codes == {"Unknown", "c1"}


def test_conflicting_patient_is_held_out(spark):
    # Made-up patients: p2 arrives twice with different races, p1 twice identically.
    rows = [("p1", D(1990, 1, 1), "F", "white", None), ("p1", D(1990, 1, 1), "F", "white", None),
            ("p2", D(1980, 1, 1), "M", "white", None), ("p2", D(1980, 1, 1), "M", "black", None)]
    patients = spark.createDataFrame(rows, PATIENT_SCHEMA)
    conflicts = conflicting_ids(patients, PATIENT_ROW, "patients").collect()
    assert [(r.id, r.versions) for r in conflicts] == [("p2", 2)]
    lookups = build_lookups({"patients": patients}, names=("gender_dim", "race_dim", "ethnicity_dim"))
    dim = build_patient_dim(patients, lookups, quarantine=spark.createDataFrame(
        [(r.table_name, r.id, r.versions) for r in conflicts], "table_name string, id string, versions bigint"))
    assert [(r.patient_key, r.patient_id, r.ethnicity_key) for r in dim.collect()] == [(1, "p1", 0)]


def test_code_rules_and_distinct_count(spark):
    dim = spark.createDataFrame([(i + 1, c) for i, c in enumerate(["E11", "E11.9", "J44.1", "C50.9", "c50", "R51",
                                                                     "Z00.0"])],
                                "diagnosis_key int, code string")
    fact = spark.createDataFrame([(1, 1), (2, 2), (3, 3), (4, 4), (5, 5), (6, 6), (6, 6), (6, 7)],
                                 "encounter_key bigint, diagnosis_key int")
    rows = {r.encounter_key: r for r in diagnosis_features(fact, dim).collect()}
    assert rows[1].has_diabetes and not rows[2].has_diabetes
    assert rows[3].has_copd and rows[4].has_cancer and not rows[5].has_cancer
    assert rows[6].chronic_dx_count == 2 and not any(rows[6][f] for f in rows[6].asDict() if f.startswith("has_"))


def test_keyword_flags_use_lookup_description(spark):
    dim = spark.createDataFrame([(1, "Nonsteroidal gel"), (2, None), (3, "Oral ANTICOAGULANT")],
                                "medication_key int, description string")
    fact = spark.createDataFrame([(1, 1), (2, 2), (3, 3), (3, 2)], "encounter_key bigint, medication_key int")
    rows = {r.encounter_key: r for r in medication_features(fact, dim).collect()}
    assert rows[1].has_steroid and not rows[1].has_antibiotic
    assert rows[2].has_steroid is None
    assert rows[3].has_anticoagulant and rows[3].num_meds == 2
    procs = spark.createDataFrame([(1, "Surgical consult"), (2, "Knee surgery")], "procedure_key int, description string")
    pfact = spark.createDataFrame([(1, 1), (2, 2)], "encounter_key bigint, procedure_key int")
    prow = {r.encounter_key: r for r in procedure_features(pfact, procs).collect()}
    assert not prow[1].had_surgery and prow[2].had_surgery


def test_age_in_completed_years(spark):
    df = spark.createDataFrame([(D(2000, 2, 29), D(2019, 2, 28)), (D(2000, 2, 29), D(2019, 3, 1)),
                                (None, D(2019, 3, 1)), (D(2010, 6, 1), D(2009, 6, 1))], "b date, at date")
    assert [r[0] for r in df.select(age_years("at", "b")).collect()] == [18, 19, None, -1]
