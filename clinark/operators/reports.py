"""Analytical reports over the warehouse and the feature table.

Each is one aggregation (partial aggregation map-side, one shuffle of at most
one row per group and task) joined to small, size-checked lookups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .features import DIAGNOSIS_RULES
from .joins import maybe_broadcast


def _rate_columns() -> list[Column]:
    return [F.count(F.lit(1)).alias("encounters"),
            F.count_if(F.col("readmitted")).alias("readmissions")]


def _with_rate(df: DataFrame) -> DataFrame:
    rate = F.when(F.col("encounters") > 0, F.col("readmissions") / F.col("encounters"))
    return df.withColumn("readmission_rate", rate.cast("double"))


def readmission_rate_by_class(features: DataFrame, encounter_dim: DataFrame,
                              encounter_class_dim: DataFrame) -> DataFrame:
    """Readmission rate per encounter class description ('Unknown' for key 0)."""
    per_key = (features.select("encounter_key", "readmitted")
               .join(encounter_dim.select("encounter_key", "encounter_class_key"), "encounter_key", "inner")
               .groupBy("encounter_class_key").agg(*_rate_columns()))
    classes = encounter_class_dim.select(F.col("encounter_class_key").alias("_k"),
                                         F.col("description").alias("encounter_class"))
    joined = per_key.join(maybe_broadcast(classes), F.col("encounter_class_key") == F.col("_k"), "left")
    out = joined.groupBy("encounter_class").agg(F.sum("encounters").alias("encounters"),
                                                F.sum("readmissions").alias("readmissions"))
    return _with_rate(out.select("encounter_class", F.col("encounters").cast("bigint").alias("encounters"),
                                 F.col("readmissions").cast("bigint").alias("readmissions")))


def readmission_rate_by_year(features: DataFrame) -> DataFrame:
    """Readmission rate per calendar year of encounter start."""
    out = (features.where(F.col("encounter_start").isNotNull())
           .groupBy(F.year("encounter_start").alias("start_year")).agg(*_rate_columns()))
    return _with_rate(out)


def readmission_rate_by_age_band(features: DataFrame, width: int = 10) -> DataFrame:
    """Readmission rate per ``width``-year age band (NULL age is its own band)."""
    band = (F.floor(F.col("age_at_encounter") / width) * width).cast("int")
    return _with_rate(features.groupBy(band.alias("age_band")).agg(*_rate_columns()))


def readmission_rate_by_condition(features: DataFrame, flags=tuple(n for n, _, _ in DIAGNOSIS_RULES)) -> DataFrame:
    """Readmission rate among encounters with each condition flag, plus 'all'.

    One pass: every flag is a conditional count in the same aggregation.
    """
    aggs = [F.count(F.lit(1)).alias("all__n"), F.count_if(F.col("readmitted")).alias("all__r")]
    for flag in flags:
        aggs += [F.count_if(F.col(flag)).alias(f"{flag}__n"),
                 F.count_if(F.col(flag) & F.col("readmitted")).alias(f"{flag}__r")]
    wide = features.agg(*aggs)
    names = list(flags) + ["all"]
    stacked = F.expr("stack({n}, {rows})".format(
        n=len(names), rows=", ".join(f"'{name}', `{name}__n`, `{name}__r`" for name in names)))
    long = wide.select(stacked.alias("condition", "encounters", "readmissions"))
    return _with_rate(long.select("condition", F.col("encounters").cast("bigint").alias("encounters"),
                                  F.col("readmissions").cast("bigint").alias("readmissions")))


def encounters_with_party_key(encounter_dim: DataFrame, encounters: DataFrame, party_dim: DataFrame,
                              party: str) -> DataFrame:
    """encounter_dim with ``<party>_key`` taken from a populated party lookup.

    Every encounter in encounter_dim has a single delivered version, so its
    distinct (id, party id) pair is unique.
    """
    key_col = f"{party}_key"
    ids = encounters.select(F.col("id").alias("encounter_id"), F.col(party).alias("_party")).distinct()
    members = party_dim.where(F.col(key_col) != 0).select(F.col("description").alias("_party"),
                                                          F.col(key_col).alias("_pk"))
    joined = (encounter_dim.drop(key_col).join(ids, "encounter_id", "left")
              .join(maybe_broadcast(members), "_party", "left"))
    return joined.withColumn(key_col, F.coalesce(F.col("_pk"), F.lit(0)).cast("int")).drop("_party", "_pk")


def readmission_rate_by_payer(features: DataFrame, encounter_dim: DataFrame, payer_dim: DataFrame,
                              payers: DataFrame) -> DataFrame:
    """Readmission rate per payer key, named from the payer reference list."""
    per_key = (features.select("encounter_key", "readmitted")
               .join(encounter_dim.select("encounter_key", "payer_key"), "encounter_key", "inner")
               .groupBy("payer_key").agg(*_rate_columns()))
    names = (payer_dim.where(F.col("payer_key") != 0)
             .join(payers.select(F.col("id").alias("description"), F.col("name").alias("payer_name")),
                   "description", "inner")
             .select(F.col("payer_key").alias("_k"), "payer_name"))
    joined = per_key.join(maybe_broadcast(names), F.col("payer_key") == F.col("_k"), "left")
    return _with_rate(joined.select(F.col("payer_key").cast("int").alias("payer_key"), "payer_name",
                                    "encounters", "readmissions"))


def readmission_rate_by_provider(features: DataFrame, encounter_dim: DataFrame, provider_dim: DataFrame,
                                 providers: DataFrame) -> DataFrame:
    """Readmission rate per provider key, with name and speciality from the provider reference list.

    An id listed more than once there gets its smallest name.
    """
    per_key = (features.select("encounter_key", "readmitted")
               .join(encounter_dim.select("encounter_key", "provider_key"), "encounter_key", "inner")
               .groupBy("provider_key").agg(*_rate_columns()))
    listed = providers.groupBy(F.col("id").alias("description")).agg(
        F.min(F.struct(F.col("name").alias("provider_name"), "speciality")).alias("listed"))
    names = (provider_dim.where(F.col("provider_key") != 0).join(listed, "description", "inner")
             .select(F.col("provider_key").alias("_k"), "listed.*"))
    joined = per_key.join(maybe_broadcast(names), F.col("provider_key") == F.col("_k"), "left")
    return _with_rate(joined.select(F.col("provider_key").cast("int").alias("provider_key"), "provider_name",
                                    "speciality", "encounters", "readmissions"))


def encounter_cost_by_class(encounter_dim: DataFrame, encounter_class_dim: DataFrame) -> DataFrame:
    """Cost totals and averages per encounter class, summed in double precision."""
    per_key = encounter_dim.groupBy("encounter_class_key").agg(
        F.count(F.lit(1)).alias("encounters"),
        F.sum(F.col("total_claim_cost").cast("double")).alias("total_claim"),
        F.sum(F.col("payer_coverage").cast("double")).alias("total_coverage"),
        F.sum(F.col("base_encounter_cost").cast("double")).alias("base_sum"),
        F.count("base_encounter_cost").alias("base_n"))
    classes = encounter_class_dim.select(F.col("encounter_class_key").alias("_k"),
                                         F.col("description").alias("encounter_class"))
    joined = per_key.join(maybe_broadcast(classes), F.col("encounter_class_key") == F.col("_k"), "left")
    out = joined.groupBy("encounter_class").agg(
        F.sum("encounters").cast("bigint").alias("encounters"),
        F.sum("total_claim").alias("total_claim"), F.sum("total_coverage").alias("total_coverage"),
        F.sum("base_sum").alias("base_sum"), F.sum("base_n").alias("base_n"))
    return out.select(
        "encounter_class", "encounters", "total_claim", "total_coverage",
        F.when(F.col("base_n") > 0, F.col("base_sum") / F.col("base_n")).alias("avg_base"),
        F.when(F.col("total_claim") != 0, F.col("total_coverage") / F.col("total_claim")).alias("coverage_share"))


def patient_encounter_counts(encounter_dim: DataFrame, patient_dim: DataFrame) -> DataFrame:
    """Per patient: encounters, first and last start date (0 / NULL when none)."""
    per_patient = encounter_dim.groupBy("patient_key").agg(
        F.count(F.lit(1)).alias("encounters"), F.min("start_date").alias("first_start"),
        F.max("start_date").alias("last_start"))
    joined = patient_dim.select("patient_key", "patient_id").join(per_patient, "patient_key", "left")
    return joined.select("patient_id", F.coalesce(F.col("encounters"), F.lit(0)).cast("bigint").alias("encounters"),
                         "first_start", "last_start")


# Relative standard deviation for the HyperLogLog++ sketch: well inside a 5% bound.
DISTINCT_RSD = 0.01
# Below this many distinct values an exact count is cheap and used instead.
EXACT_BELOW = 100


def approx_distinct_patients_by_code(conditions: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct patients per diagnosis code (HyperLogLog++).

    The sketch is merged map-side, so a code with billions of rows costs one
    fixed-size sketch per task.  Small estimates are replaced by an exact
    count, which HyperLogLog++ answers almost exactly anyway in its sparse
    range; the exact pass only sees codes whose estimate is small.
    """
    rows = conditions.where(F.col("code").isNotNull() & F.col("patient").isNotNull())
    estimate = rows.groupBy("code").agg(F.approx_count_distinct("patient", rsd).alias("patients"))
    small_codes = estimate.where(F.col("patients") < 2 * EXACT_BELOW).select("code")
    exact = (rows.join(maybe_broadcast(small_codes), "code", "left_semi")
             .groupBy("code").agg(F.count_distinct("patient").alias("exact")))
    out = estimate.join(exact, "code", "left")
    return out.select("code", F.when(F.col("exact") < EXACT_BELOW, F.col("exact"))
                      .otherwise(F.col("patients")).cast("bigint").alias("patients"))


# Accuracy parameter of percentile_approx: rank error about 1/accuracy of n.
QUANTILE_ACCURACY = 10_000


def approx_claim_cost_quantiles(encounter_dim: DataFrame, encounter_class_dim: DataFrame,
                                accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of total claim cost per class.

    ``percentile_approx`` keeps a bounded summary per group (merged map-side)
    and returns values that occur in the data.
    """
    classes = encounter_class_dim.select(F.col("encounter_class_key").alias("_k"),
                                         F.col("description").alias("encounter_class"))
    costs = (encounter_dim.where(F.col("total_claim_cost").isNotNull())
             .join(maybe_broadcast(classes), F.col("encounter_class_key") == F.col("_k"), "left"))
    q = costs.groupBy("encounter_class").agg(
        F.percentile_approx(F.col("total_claim_cost").cast("double"), [0.5, 0.9], accuracy).alias("q"))
    return q.select("encounter_class", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
