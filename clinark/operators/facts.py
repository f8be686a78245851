"""Diagnosis, medication and procedure facts, and views over them.

An event loads when its patient id, encounter id and code all resolve
exactly in the warehouse; its patient is not compared with the encounter's.
Exact repeats collapse on (encounter, patient, code, start, stop) before the
times are narrowed to dates, so one code at two times of one encounter gives
two rows.  Later loads skip events whose (encounter, code) pair is already in
the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .joins import hot_keys, maybe_broadcast, new_rows, split_hot_join
from .keys import assign_keys, max_key

# fact name -> (source extract, code lookup, code key column, column prefix)
FACTS = {
    "diagnosis_fact": ("conditions", "diagnosis_dim", "diagnosis_key", "diagnosis"),
    "medication_fact": ("medications", "medication_dim", "medication_key", "medication"),
    "procedure_fact": ("procedures", "procedure_dim", "procedure_key", "procedure"),
}


def fact_columns(fact_name: str) -> tuple[str, ...]:
    _, _, key_col, prefix = FACTS[fact_name]
    return (f"{fact_name}_key", "patient_key", "encounter_key", key_col,
            f"{prefix}_start_date", f"{prefix}_end_date")


def build_event_fact(fact_name: str, events: DataFrame, patient_dim: DataFrame,
                     encounter_dim: DataFrame, code_lookup: DataFrame,
                     existing: DataFrame | None = None, lookup_rows: int | None = None,
                     hot_patients: list | None = None, only_new: bool = False, keys_follow_ids: bool = False) -> DataFrame:
    """New fact rows appended to ``existing`` (the whole fact is returned, or
    just the new rows with ``only_new``).

    Rows are numbered in the order of their encounter id, code, patient id and
    times.  With ``keys_follow_ids`` the keys of both dimensions have the order
    of their ids, as in a warehouse built at once, and stand for the longer ids.
    """
    _, _, key_col, prefix = FACTS[fact_name]
    coded = events.where(F.col("code").isNotNull()).select("encounter", "patient", "code", "start", "stop")
    codes = code_lookup.select(F.col("code").alias("_code"), key_col)
    resolved = coded.join(maybe_broadcast(codes, known_rows=lookup_rows),
                                    F.col("code") == F.col("_code"), "inner").drop("_code")
    resolved = resolved.join(
        encounter_dim.select(F.col("encounter_id").alias("_eid"), "encounter_key"),
        F.col("encounter") == F.col("_eid"), "inner").drop("_eid").distinct()
    if keys_follow_ids:
        resolved = resolved.drop("encounter")
    if hot_patients is None:
        hot_patients = hot_keys(events.select("patient"), "patient")
    resolved = split_hot_join(resolved, patient_dim.select(F.col("patient_id").alias("_pid"), "patient_key"),
                              "patient", "_pid", hot_patients, "inner").drop("_pid", *["patient"] * keys_follow_ids)
    resolved = new_rows(resolved, existing, ["encounter_key", key_col])
    ids = ("encounter_key", "patient_key") if keys_follow_ids else ("encounter", "patient")
    keyed = assign_keys(resolved, [ids[0], "code", ids[1], "start", "stop"], f"{fact_name}_key",
                        offset=max_key(existing, f"{fact_name}_key"),
                        keep=["patient_key", "encounter_key", key_col, "start", "stop"])
    keyed = keyed.select(
        f"{fact_name}_key", "patient_key", "encounter_key", F.col(key_col).cast("int").alias(key_col),
        F.to_date("start").alias(f"{prefix}_start_date"), F.to_date("stop").alias(f"{prefix}_end_date"))
    return keyed if existing is None or only_new else existing.select(*fact_columns(fact_name)).unionByName(keyed)


def star_join(fact_name: str, fact: DataFrame, encounter_dim: DataFrame, patient_dim: DataFrame,
              code_lookup: DataFrame, lookup_rows: int | None = None) -> DataFrame:
    """A fact's rows with their encounter id and start, patient id and code text."""
    _, _, key_col, prefix = FACTS[fact_name]
    enc = encounter_dim.select("encounter_key", "encounter_id", F.col("start_date").alias("encounter_start"))
    pat = patient_dim.select(F.col("patient_key").alias("_pk"), "patient_id")
    codes = code_lookup.select(F.col(key_col).alias("_ck"), "code", "description")
    hot = hot_keys(fact.select("patient_key"), "patient_key")
    joined = (split_hot_join(fact.join(enc, "encounter_key", "inner"), pat, "patient_key", "_pk", hot, "inner")
              .join(maybe_broadcast(codes, known_rows=lookup_rows), F.col(key_col) == F.col("_ck"), "inner"))
    return joined.select(f"{fact_name}_key", "encounter_id", "patient_id", "code", "description",
                         f"{prefix}_start_date", "encounter_start")


def encounters_with_events(encounter_dim: DataFrame, facts: dict[str, DataFrame]) -> DataFrame:
    """Per encounter, whether any diagnosis, medication or procedure fact names it."""
    out = encounter_dim.select("encounter_key")
    for fact_name, flag_name in (("diagnosis_fact", "has_diagnosis"), ("medication_fact", "has_medication"),
                                 ("procedure_fact", "has_procedure")):
        present = facts[fact_name].select("encounter_key").distinct().withColumn(flag_name, F.lit(True))
        out = out.join(present, "encounter_key", "left")
        out = out.withColumn(flag_name, F.coalesce(F.col(flag_name), F.lit(False)))
    return out
