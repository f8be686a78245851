"""What was known of a patient's past when an encounter began.

Comparing each visit with all earlier ones costs the square of a patient's
visits.  Visits are therefore first gathered per patient and day, and the past
is read off running windows over those day rows, which a patient has at most one
of per calendar day.  Only dates before the encounter's own count, so a row never
changes when later encounters arrive.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import day_number
from .features import DIAGNOSIS_RULES

PAST_DAYS = 365


def patient_history_features(encounter_dim: DataFrame, diagnosis_features: DataFrame,
                             past_days: int = PAST_DAYS) -> DataFrame:
    """Earlier visits, days since the last one and conditions known so far, per encounter.

    Earlier visits are those of the same patient that started on an earlier
    day.  An encounter without a start date has none; its own conditions count.
    """
    held = reduce(lambda a, b: a.bitwiseOR(b), [
        F.when(F.col(name), 1 << i).otherwise(0) for i, (name, _, _) in enumerate(DIAGNOSIS_RULES)])
    visits = (encounter_dim.select("encounter_key", "patient_key", day_number("start_date").alias("day"),
                                   day_number("end_date").alias("end_day"))
              .join(diagnosis_features.select("encounter_key", held.alias("held")), "encounter_key", "left")
              .withColumn("held", F.coalesce("held", F.lit(0))))
    started = visits.where(F.col("day").isNotNull())
    starts = started.select("patient_key", "day", F.lit(1).alias("visits"), "held", F.lit(None).cast("int").alias("end_day"))
    # An end date counts from the day on which its visit has both started and ended.
    ends = started.where(F.col("end_day").isNotNull()).select(
        "patient_key", F.greatest("day", "end_day").alias("day"), F.lit(0).alias("visits"), F.lit(0).alias("held"), "end_day")
    days = starts.unionByName(ends).groupBy("patient_key", "day").agg(
        F.sum("visits").alias("visits"), F.bit_or("held").alias("held"), F.max("end_day").alias("end_day"))
    by_day = Window.partitionBy("patient_key").orderBy("day")
    before = by_day.rangeBetween(Window.unboundedPreceding, -1)
    past = days.select("patient_key", "day",
                       F.sum("visits").over(by_day.rangeBetween(-past_days, -1)).alias("past_visits"),
                       F.bit_or("held").over(before).alias("past_held"),
                       F.max("end_day").over(before).alias("last_end"))
    known = F.col("held").bitwiseOR(F.coalesce("past_held", F.lit(0)))
    return visits.join(past, ["patient_key", "day"], "left").select(
        "encounter_key", F.coalesce("past_visits", F.lit(0)).cast("bigint").alias("visits_past_year"),
        (F.col("day") - F.col("last_end")).cast("int").alias("days_since_last_visit"),
        F.bit_count(known).cast("int").alias("known_conditions"))
