"""The 30-day readmission label and the follow-up pairs behind it.

An encounter is readmitted when another encounter of the same patient
starts 1 to ``days`` days after it ends (dates only).  Comparing every pair of
a patient's encounters costs the square of the patient's visits, and one
patient may hold a large share of all visits.  The label therefore works on
days instead of visits: starts are counted per (patient, day) with map-side
partial aggregation, so a patient's rows shrink to at most one per calendar
day before any shuffle, and a range window over those day rows counts the
starts in ``(end, end + days]``.  A patient's window partition is bounded by
the number of distinct days, not by the number of visits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import day_number

READMISSION_DAYS = 30


def readmission_label(encounter_dim: DataFrame, days: int = READMISSION_DAYS) -> DataFrame:
    """``(encounter_key, readmitted)`` for every encounter, never NULL."""
    enc = encounter_dim.select("encounter_key", "patient_key",
                               day_number("start_date").alias("start_day"),
                               day_number("end_date").alias("end_day"))
    starts = (enc.where(F.col("start_day").isNotNull())
              .groupBy("patient_key", F.col("start_day").alias("day"))
              .agg(F.count(F.lit(1)).alias("starts")))
    ends = (enc.where(F.col("end_day").isNotNull())
            .select("patient_key", F.col("end_day").alias("day")).distinct()
            .withColumn("starts", F.lit(0).cast("bigint")))
    window = (Window.partitionBy("patient_key").orderBy("day").rangeBetween(1, days))
    followups = (starts.withColumn("is_end", F.lit(False))
                 .unionByName(ends.withColumn("is_end", F.lit(True)))
                 .withColumn("later_starts", F.sum("starts").over(window))
                 .where(F.col("is_end"))
                 .select("patient_key", F.col("day").alias("end_day"),
                         F.coalesce(F.col("later_starts"), F.lit(0)).alias("later_starts")))
    labelled = enc.join(followups, ["patient_key", "end_day"], "left")
    # An encounter that ends before it starts may fall inside its own window;
    # it must not count itself.
    own_start = F.when((F.col("start_day") > F.col("end_day")) &
                       (F.col("start_day") <= F.col("end_day") + days), 1).otherwise(0)
    readmitted = F.coalesce(F.col("later_starts") - own_start > 0, F.lit(False))
    return labelled.select("encounter_key", readmitted.alias("readmitted"))


def followup_pairs(encounter_dim: DataFrame, days: int = READMISSION_DAYS) -> DataFrame:
    """Every (index, follow-up) pair of one patient with a gap of 1 to ``days`` days.

    A band join: each index encounter is matched only against follow-ups in
    its own and the next ``days``-wide day bucket, so candidate pairs are
    limited to visits at most two buckets apart even for the busiest patient.
    """
    enc = encounter_dim.select("encounter_key", "patient_key",
                               day_number("start_date").alias("start_day"),
                               day_number("end_date").alias("end_day"))
    index = (enc.where(F.col("end_day").isNotNull())
             .select(F.col("encounter_key").alias("index_encounter_key"), "patient_key", "end_day",
                     F.explode(F.array(F.floor(F.col("end_day") / days),
                                       F.floor(F.col("end_day") / days) + 1)).alias("bucket")))
    later = (enc.where(F.col("start_day").isNotNull())
             .select(F.col("encounter_key").alias("followup_encounter_key"),
                     F.col("patient_key").alias("_pk"), "start_day",
                     F.floor(F.col("start_day") / days).alias("_bucket")))
    pairs = index.join(later, (F.col("patient_key") == F.col("_pk")) & (F.col("bucket") == F.col("_bucket"))
                       & (F.col("start_day") > F.col("end_day"))
                       & (F.col("start_day") <= F.col("end_day") + days)
                       & (F.col("index_encounter_key") != F.col("followup_encounter_key")), "inner")
    return pairs.select("index_encounter_key", "followup_encounter_key", "patient_key",
                        (F.col("start_day") - F.col("end_day")).cast("int").alias("gap_days"))
