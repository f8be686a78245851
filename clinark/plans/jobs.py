"""Named jobs over a folder of raw extracts.

Each job takes a SparkSession and the folder holding the extracts
(``<folder>/<table>.parquet``) and returns a DataFrame.  Jobs that need the
warehouse share one build per application and folder (see ``context``);
jobs that only need raw extracts read them directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..models import datasets
from ..operators import dimensions, facts, features, history, labels, quality, reports
from ..operators.keys import assign_keys
from ..operators.lookups import PARTY_LOOKUPS, build_lookups, party_members
from ..sources.extracts import CLINICAL_EXTRACTS, ingest_staging as ingest_extracts
from ..session import apply_defaults
from . import context
from .sql import run_query
from .warehouse import FACT_NAMES, WAREHOUSE_TABLES, Warehouse, load_delivery, refresh_features, row_counts


def _wh(spark: SparkSession, source_dir: str) -> Warehouse:
    return context.warehouse(spark, source_dir)


def _features(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).table("encounter_fact")


# ---------------------------------------------------------------- lookups

def _lookup_job(name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return _wh(spark, source_dir).table(name)
    job.__name__ = name
    job.__doc__ = f"The published {name} lookup, Unknown member included."
    return job


gender_dim = _lookup_job("gender_dim")
race_dim = _lookup_job("race_dim")
ethnicity_dim = _lookup_job("ethnicity_dim")
encounter_class_dim = _lookup_job("encounter_class_dim")
diagnosis_dim = _lookup_job("diagnosis_dim")
medication_dim = _lookup_job("medication_dim")
procedure_dim = _lookup_job("procedure_dim")
encounter_code_dim = _lookup_job("encounter_code_dim")
reason_code_dim = _lookup_job("reason_code_dim")


def party_dims(spark: SparkSession, source_dir: str) -> DataFrame:
    """The organization, provider and payer lookups as published (Unknown only)."""
    return party_members(_wh(spark, source_dir).lookups())


def populated_party_dims(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three party lookups filled from the encounters' party ids."""
    built = build_lookups({"encounters": context.extract(spark, source_dir, "encounters")},
                          populate_parties=True, names=tuple(PARTY_LOOKUPS))
    return party_members(built)


# ------------------------------------------------------ dimensions and facts

def patient_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).table("patient_dim")


def encounter_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).table("encounter_dim")


def diagnosis_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).table("diagnosis_fact")


def medication_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).table("medication_fact")


def procedure_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).table("procedure_fact")


def conflicting_staging_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patient and encounter ids held out of the warehouse, with their version counts."""
    return _wh(spark, source_dir).quarantine()


def assign_surrogate_keys(spark: SparkSession, source_dir: str, offset: int = 1_000_000) -> DataFrame:
    """Dense keys after ``offset`` for the distinct encounter ids named by procedures."""
    ids = (context.extract(spark, source_dir, "procedures").select(F.col("encounter").alias("natural_key"))
           .where(F.col("natural_key").isNotNull()).distinct())
    return assign_keys(ids, "natural_key", "surrogate_key", offset=offset).select("natural_key", "surrogate_key")


def conform_encounters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw encounter rows in warehouse types, row for row."""
    return dimensions.conform_encounters(context.extract(spark, source_dir, "encounters"))


def star_join_events(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return facts.star_join("procedure_fact", wh.table("procedure_fact"), wh.table("encounter_dim"),
                           wh.table("patient_dim"), wh.table("procedure_dim"))


def encounters_with_events(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return facts.encounters_with_events(wh.table("encounter_dim"), {f: wh.table(f) for f in FACT_NAMES})


# ------------------------------------------------------- label and features

def readmission_label(spark: SparkSession, source_dir: str) -> DataFrame:
    return labels.readmission_label(_wh(spark, source_dir).table("encounter_dim"))


def followup_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return labels.followup_pairs(_wh(spark, source_dir).table("encounter_dim"))


def diagnosis_features(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return features.diagnosis_features(wh.table("diagnosis_fact"), wh.table("diagnosis_dim"))


def medication_features(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return features.medication_features(wh.table("medication_fact"), wh.table("medication_dim"))


def procedure_features(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return features.procedure_features(wh.table("procedure_fact"), wh.table("procedure_dim"))


def age_at_encounter(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return features.age_at_encounter(wh.table("encounter_dim"), wh.table("patient_dim"))


def patient_history_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """What was known of each encounter's patient when it began."""
    return history.patient_history_features(_wh(spark, source_dir).table("encounter_dim"),
                                            diagnosis_features(spark, source_dir))


def build_encounter_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The published per-encounter feature table."""
    return _features(spark, source_dir)


def temporal_split(spark: SparkSession, source_dir: str) -> DataFrame:
    return datasets.split_labels(_features(spark, source_dir))


def feature_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    return datasets.feature_vectors(_features(spark, source_dir))


def label_balance_by_split(spark: SparkSession, source_dir: str) -> DataFrame:
    return datasets.label_balance(_features(spark, source_dir))


def feature_table_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    train, _ = datasets.temporal_split(_features(spark, source_dir))
    return datasets.feature_profile(train)


# ------------------------------------------------------------------ reports

def readmission_rate_by_class(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return reports.readmission_rate_by_class(wh.table("encounter_fact"), wh.table("encounter_dim"),
                                             wh.table("encounter_class_dim"))


def readmission_rate_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.readmission_rate_by_year(_features(spark, source_dir))


def readmission_rate_by_age_band(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.readmission_rate_by_age_band(_features(spark, source_dir))


def readmission_rate_by_condition(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.readmission_rate_by_condition(_features(spark, source_dir))


def _encounters_by_party(spark: SparkSession, source_dir: str, party: str) -> tuple[DataFrame, DataFrame]:
    """encounter_dim with the party's keys filled in, and the populated lookup they come from."""
    encounters = context.extract(spark, source_dir, "encounters")
    lookup = build_lookups({"encounters": encounters}, populate_parties=True, names=(f"{party}_dim",))[f"{party}_dim"]
    visits = _wh(spark, source_dir).table("encounter_dim")
    return reports.encounters_with_party_key(visits, encounters, lookup, party), lookup


def readmission_rate_by_payer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rates per payer, with payer keys from the populated payer lookup."""
    with_payer, payer_dim = _encounters_by_party(spark, source_dir, "payer")
    return reports.readmission_rate_by_payer(_features(spark, source_dir), with_payer, payer_dim,
                                             context.extract(spark, source_dir, "payers"))


def readmission_rate_by_provider(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rates per provider, with provider keys from the populated provider lookup."""
    with_provider, provider_dim = _encounters_by_party(spark, source_dir, "provider")
    return reports.readmission_rate_by_provider(_features(spark, source_dir), with_provider, provider_dim,
                                                context.extract(spark, source_dir, "providers"))


def encounter_cost_by_class(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return reports.encounter_cost_by_class(wh.table("encounter_dim"), wh.table("encounter_class_dim"))


def patient_encounter_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return reports.patient_encounter_counts(wh.table("encounter_dim"), wh.table("patient_dim"))


def approx_distinct_patients_by_code(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_distinct_patients_by_code(context.extract(spark, source_dir, "conditions"))


def approx_claim_cost_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return reports.approx_claim_cost_quantiles(wh.table("encounter_dim"), wh.table("encounter_class_dim"))


# ------------------------------------------------------------------ quality

def check_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_unique(_wh(spark, source_dir).tables())


def check_not_null_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_not_null(_wh(spark, source_dir).tables())


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_references(_wh(spark, source_dir).tables())


def check_feature_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_ranges(_features(spark, source_dir))


def staging_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.staging_orphans(context.sources(spark, source_dir))


def preview_rows(spark: SparkSession, source_dir: str, n: int = 2) -> DataFrame:
    """A couple of raw rows of each extract, every delivered column included."""
    apply_defaults(spark)
    frames = {name: spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet") for name in CLINICAL_EXTRACTS}
    return quality.preview_rows(frames, n)


# ------------------------------------------------------- staging and loads

def ingest_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the five extracts as staging tables (replacing earlier runs); row counts."""
    apply_defaults(spark)
    return ingest_extracts(spark, source_dir, context.work_store(spark, source_dir, "staging"))


def audit_staging_tables(spark: SparkSession, source_dir: str,
                         names: tuple[str, ...] = ("patients", "conditions", "medications", "procedures",
                                                   "encounters", "allergies")) -> DataFrame:
    """Existence and row counts of staging tables; ``allergies`` is never delivered."""
    store = context.staging(spark, source_dir)
    return quality.audit_tables(spark, store, list(names))


def build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the 18 published warehouse tables."""
    return row_counts(_wh(spark, source_dir).tables(WAREHOUSE_TABLES))


def incremented_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """A warehouse built from the extracts, then loaded with ``encounter_updates``."""
    wh = context.warehouse(spark, source_dir, purpose="incremented")
    marker = "encounter_updates_loaded"
    if not wh.store.exists("loads", marker):
        load_delivery(spark, wh, {"encounters": context.extract(spark, source_dir, "encounter_updates")})
        wh.store.replace("loads", marker, spark.createDataFrame([("encounter_updates",)], "delivery string"))
    return wh


def load_warehouse_increment(spark: SparkSession, source_dir: str) -> DataFrame:
    """encounter_dim after the insert-only load of ``encounter_updates``."""
    enc = incremented_warehouse(spark, source_dir).table("encounter_dim")
    return enc.select("encounter_id", "encounter_key", "patient_key", "start_date", "end_date",
                      "encounter_class_key")


def refresh_encounter_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feature table recomputed and upserted after the encounter increment."""
    wh = incremented_warehouse(spark, source_dir)
    marker = "features_refreshed"
    if not wh.store.exists("loads", marker):
        refresh_features(spark, wh)
        wh.store.replace("loads", marker, spark.createDataFrame([("encounter_fact",)], "table_name string"))
    return wh.table("encounter_fact")


def parameterised_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """A user's parameterised SQL over the warehouse: readmissions per class since a date."""
    sql = ("SELECT c.description AS encounter_class, count(*) AS encounters, "
           "count_if(f.readmitted) AS readmissions "
           "FROM encounter_fact f JOIN encounter_dim e ON f.encounter_key = e.encounter_key "
           "JOIN encounter_class_dim c ON e.encounter_class_key = c.encounter_class_key "
           "WHERE f.encounter_start >= :since AND f.age_at_encounter >= :min_age "
           "GROUP BY c.description")
    return run_query(spark, _wh(spark, source_dir), sql, {"since": "2015-01-01", "min_age": 18})


def stream_encounter_increment(spark: SparkSession, source_dir: str) -> DataFrame:
    """encounter_dim after ``encounter_updates`` was consumed as a stream of deliveries."""
    from ..streaming.encounters import run_encounter_stream
    wh = context.warehouse(spark, source_dir, purpose="streamed")
    enc = run_encounter_stream(spark, f"{source_dir.rstrip('/')}/encounter_updates.parquet", wh,
                               f"{wh.store.root}/stream-checkpoint")
    return enc.select("encounter_id", "encounter_key", "patient_key", "start_date", "end_date",
                      "encounter_class_key")
