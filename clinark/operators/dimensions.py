"""Patient and encounter dimensions, conflict quarantine and encounter conforming.

A delivered id may come with exact repeats (collapsed) or with disagreeing
rows.  An id whose rows disagree over the compared columns is a conflict: it
is held out of the warehouse and listed in the quarantine, never resolved by
guessing.  Both dimensions are insert-only: a load adds ids it has not seen,
numbered after the current maximum key in binary order of the id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.scratch import materialize
from .joins import hot_keys, lookup_join, maybe_broadcast, new_rows, not_in_target, split_hot_join
from .keys import assign_keys, max_key

# Columns that make up one version of a delivered patient or encounter.
PATIENT_ROW = ("id", "birthdate", "gender", "race", "ethnicity")
ENCOUNTER_ROW = ("id", "patient", "start", "stop", "organization", "provider", "payer",
                 "encounterclass", "code", "reasoncode", "base_encounter_cost",
                 "total_claim_cost", "payer_coverage")

PATIENT_DIM_COLUMNS = ("patient_key", "patient_id", "birthdate", "gender_key", "race_key",
                       "ethnicity_key")
ENCOUNTER_DIM_COLUMNS = ("encounter_key", "encounter_id", "patient_key", "start_date", "end_date",
                         "organization_key", "provider_key", "payer_key", "encounter_class_key",
                         "encounter_code_key", "reason_code_key", "base_encounter_cost",
                         "total_claim_cost", "payer_coverage")
COST_COLUMNS = ("base_encounter_cost", "total_claim_cost", "payer_coverage")


def split_repeated(df: DataFrame, row_cols: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """Rows whose id (the first column) stands alone, and rows whose id is repeated.

    Only the ids are shuffled to tell them apart, unless very many are repeated.
    """
    rows = df.select(*row_cols)
    ids = rows.groupBy(F.col(row_cols[0]).alias("_repeated")).count().where("count > 1").select("_repeated")
    ids = maybe_broadcast(materialize(ids, "repeated_ids"))
    same = F.col(row_cols[0]).eqNullSafe(F.col("_repeated"))
    return rows.join(ids, same, "left_anti"), rows.join(ids, same, "left_semi")


def single_version_rows(df: DataFrame, row_cols: tuple[str, ...]) -> DataFrame:
    """One row per id (the first column) whose rows agree on every other column.

    The smallest and largest row of a repeated id (NULLs compare equal to
    NULLs) are equal exactly when the id has a single version.
    """
    id_col, others = row_cols[0], list(row_cols[1:])
    version = F.struct(*others)
    alone, repeated = split_repeated(df, row_cols)
    per_id = repeated.groupBy(id_col).agg(F.min(version).alias("_lo"), F.max(version).alias("_hi"))
    return alone.unionByName(per_id.where(F.col("_lo") == F.col("_hi")).select(id_col, "_lo.*"))


def conflicting_ids(df: DataFrame, row_cols: tuple[str, ...], table_name: str) -> DataFrame:
    """Ids with two or more different rows: ``(table_name, id, versions)``."""
    id_col = row_cols[0]
    return (split_repeated(df, row_cols)[1].distinct().groupBy(id_col)
            .agg(F.count(F.lit(1)).alias("versions"))
            .where(F.col("versions") >= 2)
            .select(F.lit(table_name).alias("table_name"), F.col(id_col).alias("id"), "versions"))


def staging_conflicts(patients: DataFrame, encounters: DataFrame) -> DataFrame:
    """Quarantine list of both extracts."""
    return conflicting_ids(patients, PATIENT_ROW, "patients").unionByName(
        conflicting_ids(encounters, ENCOUNTER_ROW, "encounters"))


def _exclude_quarantined(df: DataFrame, id_col: str, quarantine: DataFrame | None, table_name: str) -> DataFrame:
    if quarantine is None:
        return df
    held = quarantine.where(F.col("table_name") == table_name).select("id")
    return not_in_target(df, held, {id_col: "id"})


def build_patient_dim(patients: DataFrame, lookups: dict[str, DataFrame],
                      existing: DataFrame | None = None, quarantine: DataFrame | None = None,
                      lookup_rows: dict[str, int] | None = None, only_new: bool = False) -> DataFrame:
    """New patients appended to ``existing`` (all of patient_dim is returned,
    or just the new rows with ``only_new``).

    A patient's demographic keys point at the lookup member whose description
    equals the value exactly, and are 0 when the value is NULL.
    """
    lookup_rows = lookup_rows or {}
    clean = single_version_rows(patients, PATIENT_ROW)
    clean = _exclude_quarantined(clean, "id", quarantine, "patients")
    new = new_rows(clean, existing, {"id": "patient_id"})
    for name, column in (("gender_dim", "gender"), ("race_dim", "race"), ("ethnicity_dim", "ethnicity")):
        key_col = name[: -len("_dim")] + "_key"
        new = lookup_join(new, lookups[name], column, "description", key_col,
                          known_rows=lookup_rows.get(name))
    new = new.select(F.col("id").alias("patient_id"), "birthdate", "gender_key", "race_key", "ethnicity_key")
    keyed = assign_keys(new, "patient_id", "patient_key", offset=max_key(existing, "patient_key"))
    keyed = keyed.select(*PATIENT_DIM_COLUMNS)
    return keyed if existing is None or only_new else existing.select(*PATIENT_DIM_COLUMNS).unionByName(keyed)


def build_encounter_dim(encounters: DataFrame, patient_dim: DataFrame, lookups: dict[str, DataFrame],
                        existing: DataFrame | None = None, quarantine: DataFrame | None = None,
                        lookup_rows: dict[str, int] | None = None,
                        hot_patients: list | None = None, only_new: bool = False) -> DataFrame:
    """New encounters of known patients appended to ``existing`` (or alone,
    with ``only_new``).

    Conflicting ids are held out, encounters whose patient id matches no
    patient_dim row exactly are dropped, lookup keys are exact-text matches
    (0 when NULL or unmatched) and costs are narrowed to 32-bit floats.
    """
    lookup_rows = lookup_rows or {}
    clean = single_version_rows(encounters, ENCOUNTER_ROW)
    clean = _exclude_quarantined(clean, "id", quarantine, "encounters")
    new = new_rows(clean, existing, {"id": "encounter_id"})
    for name, column in (("organization_dim", "organization"), ("provider_dim", "provider"),
                         ("payer_dim", "payer"), ("encounter_class_dim", "encounterclass")):
        new = lookup_join(new, lookups[name], column, "description", name[: -len("_dim")] + "_key",
                          known_rows=lookup_rows.get(name))
    for name, column in (("encounter_code_dim", "code"), ("reason_code_dim", "reasoncode")):
        new = lookup_join(new, lookups[name], column, "code", name[: -len("_dim")] + "_key",
                          known_rows=lookup_rows.get(name))
    new = new.select(
        F.col("id").alias("encounter_id"), "patient",
        F.to_date("start").alias("start_date"), F.to_date("stop").alias("end_date"),
        "organization_key", "provider_key", "payer_key", "encounter_class_key",
        "encounter_code_key", "reason_code_key",
        *[F.col(c).cast("float").alias(c) for c in COST_COLUMNS])
    # Rows are narrow by now: this join and the numbering shuffle them.
    patients = patient_dim.select(F.col("patient_id").alias("_pid"), "patient_key")
    if hot_patients is None:
        hot_patients = hot_keys(encounters.select("patient"), "patient")
    new = split_hot_join(new, patients, "patient", "_pid", hot_patients, "inner").drop("_pid", "patient")
    keyed = assign_keys(new, "encounter_id", "encounter_key", offset=max_key(existing, "encounter_key"))
    keyed = keyed.select(*ENCOUNTER_DIM_COLUMNS)
    return keyed if existing is None or only_new else existing.select(*ENCOUNTER_DIM_COLUMNS).unionByName(keyed)


def conform_encounters(encounters: DataFrame) -> DataFrame:
    """Raw encounter rows renamed, ordered and cast to warehouse types, row for row."""
    return encounters.select(
        F.col("id").cast("string").alias("encounter_id"),
        F.col("patient").cast("string").alias("patient_id"),
        F.to_date("start").alias("start_date"),
        F.to_date("stop").alias("end_date"),
        F.col("encounterclass").cast("string").alias("encounter_class"),
        F.col("code").cast("string").alias("code"),
        F.col("reasoncode").cast("string").alias("reason_code"),
        *[F.col(c).cast("float").alias(c) for c in COST_COLUMNS])
