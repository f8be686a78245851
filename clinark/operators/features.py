"""The per-encounter feature table and its building blocks.

Each event kind is aggregated to one row per encounter before any join, so
the three facts are never multiplied against each other, and every block
arrives hash-partitioned by ``encounter_key``; the final left joins reuse that
partitioning.  Rules are data: a flag is a name and a predicate over the code
or the lookup description.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import age_years, code_equals, code_prefix, has_keyword
from .joins import hot_keys, maybe_broadcast, split_hot_join

# Chronic-condition flags: feature name -> rule on the diagnosis code
# ("=" exact match, "^" case-sensitive prefix), in model order.
DIAGNOSIS_RULES = (
    ("has_diabetes", "=", "E11"),
    ("has_hypertension", "=", "I10"),
    ("has_copd", "^", "J44"),
    ("has_asthma", "^", "J45"),
    ("has_heart_failure", "^", "I50"),
    ("has_arthritis", "^", "M19"),
    ("has_depression", "^", "F32"),
    ("has_kidney_disease", "^", "N18"),
    ("has_cancer", "^", "C"),
    ("has_alzheimers", "^", "G30"),
)

# Medication flags: feature name -> word the lookup description contains, any case.
MEDICATION_RULES = (
    ("has_anticoagulant", "anticoagulant"),
    ("has_antibiotic", "antibiotic"),
    ("has_steroid", "steroid"),
)

# Procedure flags: feature name -> word the lookup description contains, any case.
PROCEDURE_RULES = (
    ("had_surgery", "surgery"),
    ("had_biopsy", "biopsy"),
)

# The model's 22 inputs, in vector order.
FEATURES = (
    "age_at_encounter", "gender_key", "race_key", "ethnicity_key",
    *[name for name, _, _ in DIAGNOSIS_RULES], "chronic_dx_count",
    "num_meds", *[name for name, _ in MEDICATION_RULES],
    "num_procedures", *[name for name, _ in PROCEDURE_RULES],
)

BOOLEAN_FEATURES = tuple(name for name in FEATURES if name.startswith(("has_", "had_")))
COUNT_FEATURES = ("chronic_dx_count", "num_meds", "num_procedures")

FEATURE_TABLE_COLUMNS = ("encounter_key", "patient_key", "encounter_start", "encounter_end",
                         *FEATURES, "readmitted")


def _code_rule(code: Column, kind: str, value: str) -> Column:
    return code_equals(code, value) if kind == "=" else code_prefix(code, value)


def diagnosis_features(diagnosis_fact: DataFrame, diagnosis_dim: DataFrame,
                       lookup_rows: int | None = None, rules=DIAGNOSIS_RULES) -> DataFrame:
    """Ten chronic-condition flags and the number of distinct diagnosis codes."""
    codes = diagnosis_dim.where(F.col("code").isNotNull()).select(
        F.col("diagnosis_key").alias("_dk"),
        *[F.coalesce(_code_rule(F.col("code"), kind, value), F.lit(False)).alias(name)
          for name, kind, value in rules])
    joined = diagnosis_fact.select("encounter_key", "diagnosis_key").join(
        maybe_broadcast(codes, known_rows=lookup_rows), F.col("diagnosis_key") == F.col("_dk"), "inner")
    return joined.groupBy("encounter_key").agg(
        *[F.bool_or(name).alias(name) for name, _, _ in rules],
        F.size(F.collect_set("diagnosis_key")).alias("chronic_dx_count"))


def _keyword_block(fact: DataFrame, lookup: DataFrame, key_col: str, count_name: str,
                   rules, lookup_rows: int | None) -> DataFrame:
    words = lookup.select(F.col(key_col).alias("_k"),
                          *[has_keyword(F.col("description"), word).alias(name) for name, word in rules])
    joined = fact.select("encounter_key", key_col).join(
        maybe_broadcast(words, known_rows=lookup_rows), F.col(key_col) == F.col("_k"), "inner")
    return joined.groupBy("encounter_key").agg(
        F.size(F.collect_set(key_col)).alias(count_name),
        *[F.bool_or(name).alias(name) for name, _ in rules])


def medication_features(medication_fact: DataFrame, medication_dim: DataFrame,
                        lookup_rows: int | None = None, rules=MEDICATION_RULES) -> DataFrame:
    """Number of distinct medications and drug-class flags from lookup descriptions."""
    return _keyword_block(medication_fact, medication_dim, "medication_key", "num_meds", rules, lookup_rows)


def procedure_features(procedure_fact: DataFrame, procedure_dim: DataFrame,
                       lookup_rows: int | None = None, rules=PROCEDURE_RULES) -> DataFrame:
    """Number of distinct procedures and surgery / biopsy flags."""
    return _keyword_block(procedure_fact, procedure_dim, "procedure_key", "num_procedures", rules, lookup_rows)


def age_at_encounter(encounter_dim: DataFrame, patient_dim: DataFrame) -> DataFrame:
    """``(encounter_key, age_at_encounter)``: completed years at the encounter's start."""
    pat = patient_dim.select(F.col("patient_key").alias("_pk"), "birthdate")
    hot = hot_keys(encounter_dim.select("patient_key"), "patient_key")
    joined = split_hot_join(encounter_dim.select("encounter_key", "patient_key", "start_date"), pat,
                            "patient_key", "_pk", hot, "left")
    return joined.select("encounter_key", age_years("start_date", "birthdate").alias("age_at_encounter"))


def encounter_features(encounter_dim: DataFrame, patient_dim: DataFrame, lookups: dict[str, DataFrame],
                       facts: dict[str, DataFrame], label: DataFrame,
                       lookup_rows: dict[str, int] | None = None) -> DataFrame:
    """The 27-column feature table, one row per encounter.

    Encounters without events of a kind get counts 0 and flags false; only
    the age may be NULL.
    """
    lookup_rows = lookup_rows or {}
    dx = diagnosis_features(facts["diagnosis_fact"], lookups["diagnosis_dim"], lookup_rows.get("diagnosis_dim"))
    meds = medication_features(facts["medication_fact"], lookups["medication_dim"],
                               lookup_rows.get("medication_dim"))
    procs = procedure_features(facts["procedure_fact"], lookups["procedure_dim"],
                               lookup_rows.get("procedure_dim"))
    pat = patient_dim.select(F.col("patient_key").alias("_pk"), "birthdate", "gender_key", "race_key",
                             "ethnicity_key")
    visits = encounter_dim.select("encounter_key", "patient_key", F.col("start_date").alias("encounter_start"),
                                  F.col("end_date").alias("encounter_end"))
    # A patient with a large share of all visits joins a broadcast copy of its own row.
    hot = hot_keys(encounter_dim.select("patient_key"), "patient_key")
    spine = split_hot_join(visits, pat, "patient_key", "_pk", hot, "inner")
    table = (spine.join(dx, "encounter_key", "left").join(meds, "encounter_key", "left")
             .join(procs, "encounter_key", "left").join(label, "encounter_key", "left"))
    filled = []
    for name in FEATURES:
        if name == "age_at_encounter":
            filled.append(age_years("encounter_start", "birthdate").alias(name))
        elif name in BOOLEAN_FEATURES:
            filled.append(F.coalesce(F.col(name), F.lit(False)).alias(name))
        else:
            filled.append(F.coalesce(F.col(name), F.lit(0)).cast("int").alias(name))
    return table.select("encounter_key", "patient_key", "encounter_start", "encounter_end", *filled,
                        F.coalesce(F.col("readmitted"), F.lit(False)).alias("readmitted"))
