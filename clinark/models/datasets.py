"""From the feature table to model inputs: splits, vectors, folds and profiles."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.features import BOOLEAN_FEATURES, FEATURES
from ..operators.keys import assign_keys

# Encounters that start before this date train the model; the rest test it.
DEFAULT_CUTOFF = "2018-01-01"


def _cutoff(cutoff: str | dt.date) -> F.Column:
    return F.lit(str(cutoff)).cast("date")


def temporal_split(features: DataFrame, cutoff: str | dt.date = DEFAULT_CUTOFF,
                   date_col: str = "encounter_start") -> tuple[DataFrame, DataFrame]:
    """``(train, test)``: before the cutoff, and on or after it.  NULL dates are in neither."""
    return (features.where(F.col(date_col) < _cutoff(cutoff)),
            features.where(F.col(date_col) >= _cutoff(cutoff)))


def split_labels(features: DataFrame, cutoff: str | dt.date = DEFAULT_CUTOFF,
                 date_col: str = "encounter_start") -> DataFrame:
    """``(encounter_key, split)`` with 'train' or 'test'; NULL dates are left out."""
    split = F.when(F.col(date_col) < _cutoff(cutoff), "train").otherwise("test")
    return features.where(F.col(date_col).isNotNull()).select("encounter_key", split.alias("split"))


def feature_array(prefix: str = "") -> F.Column:
    """The 22 features as ``array<double>``: true 1, false 0, NULL age (or count) 0."""
    items = []
    for name in FEATURES:
        c = F.col(prefix + name)
        if name in BOOLEAN_FEATURES:
            items.append(F.when(c, 1.0).otherwise(0.0))
        else:
            items.append(F.coalesce(c.cast("double"), F.lit(0.0)))
    return F.array(*items)


def feature_vectors(features: DataFrame) -> DataFrame:
    """``(encounter_key, features array<double>, label double)`` in model order."""
    return features.select("encounter_key", feature_array().alias("features"),
                           F.when(F.col("readmitted"), 1.0).otherwise(0.0).alias("label"))


def assemble(features: DataFrame, keep: tuple[str, ...] = ("encounter_key", "encounter_start")) -> DataFrame:
    """Rows with an ML ``features`` vector and a double ``label`` column."""
    return features.select(*keep, array_to_vector(feature_array()).alias("features"),
                           F.when(F.col("readmitted"), 1.0).otherwise(0.0).alias("label"))


def label_balance(features: DataFrame, cutoff: str | dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Rows, positives and positive rate in each split present."""
    labelled = features.where(F.col("encounter_start").isNotNull()).select(
        F.when(F.col("encounter_start") < _cutoff(cutoff), "train").otherwise("test").alias("split"),
        "readmitted")
    out = labelled.groupBy("split").agg(F.count(F.lit(1)).alias("rows"),
                                        F.count_if(F.col("readmitted")).alias("positives"))
    return out.select("split", "rows", "positives",
                      (F.col("positives") / F.col("rows")).cast("double").alias("positive_rate"))


def feature_profile(rows: DataFrame) -> DataFrame:
    """Per feature: position, non-NULL count, NULLs, mean, minimum and maximum (one pass)."""
    aggs = []
    for name in FEATURES:
        value = F.col(name).cast("int").cast("double") if name in BOOLEAN_FEATURES else F.col(name).cast("double")
        aggs += [F.count(value).alias(f"{name}__n"), F.count_if(value.isNull()).alias(f"{name}__z"),
                 F.avg(value).alias(f"{name}__mean"), F.min(value).alias(f"{name}__min"),
                 F.max(value).alias(f"{name}__max")]
    wide = rows.agg(*aggs)
    stacked = F.expr("stack({n}, {rows})".format(n=len(FEATURES), rows=", ".join(
        f"'{name}', {i}, `{name}__n`, `{name}__z`, `{name}__mean`, `{name}__min`, `{name}__max`"
        for i, name in enumerate(FEATURES))))
    return wide.select(stacked.alias("feature", "position", "non_null", "nulls", "mean", "min_value", "max_value")) \
        .select("feature", F.col("position").cast("int"), F.col("non_null").cast("bigint"),
                F.col("nulls").cast("bigint"), "mean", "min_value", "max_value")


def _reaches(c: F.Column, value) -> F.Column:
    """Whether ``c`` stands at or after ``value`` when NULLs come last."""
    return c.isNull() if value is None else F.coalesce(c >= F.lit(value), F.lit(True))


def with_folds(train: DataFrame, k: int = 5, label_col: str = "readmitted",
               order_cols: tuple[str, str] = ("encounter_start", "encounter_key")) -> DataFrame:
    """``train`` with its ``fold``: class-balanced, unshuffled folds in time order.

    Within each label value rows are ranked by ``order_cols``, a date and a
    unique key, from 0 and fold = floor(rank * k / class size), so each fold is
    a contiguous time block of each class.  Counts per date tell on which date
    a fold begins, and only the rows of those dates are ranked to find its first
    row.  All other rows are compared with the first rows where they lie.
    """
    date, key = (F.col(c) for c in order_cols)
    label = F.col(label_col)
    of_class = Window.partitionBy(label_col)
    cuts = (train.groupBy(label_col, order_cols[0]).agg(F.count("*").alias("_rows"))
            .withColumn("_size", F.sum("_rows").over(of_class))
            .withColumn("_before", F.sum("_rows").over(of_class.orderBy(date.asc_nulls_last())) - F.col("_rows"))
            .withColumn("_cut", F.explode(F.sequence(F.lit(1), F.lit(k - 1))))
            .withColumn("_place", F.expr(f"(_cut * _size + {k - 1}) div {k} - _before"))
            .where("_place >= 0 AND _place < _rows").select(label_col, order_cols[0], "_place").collect())
    if not cuts:
        return train.withColumn("fold", F.lit(0))
    on_date = reduce(or_, [label.eqNullSafe(F.lit(c[0])) & date.eqNullSafe(F.lit(c[1])) for c in cuts])
    ranked = assign_keys(train.where(on_date).select(label_col, *order_cols), [label_col, *order_cols], "_rank")
    begins = {(r[0], r[1]): r[2] for r in ranked.groupBy(label_col, order_cols[0]).agg(F.min("_rank")).collect()}
    firsts = ranked.where(F.col("_rank").isin([begins[c[0], c[1]] + c[2] for c in cuts])).collect()
    fold = sum((F.when(label.eqNullSafe(F.lit(r[0])) & _reaches(date, r[1])
                       & (~date.eqNullSafe(F.lit(r[1])) | _reaches(key, r[2])), 1).otherwise(0) for r in firsts), F.lit(0))
    return train.withColumn("fold", fold)


def stratified_folds(train: DataFrame, k: int = 5, label_col: str = "readmitted",
                     order_cols: tuple[str, str] = ("encounter_start", "encounter_key")) -> DataFrame:
    """``(encounter_key, <label>, fold)`` of every row, as ``with_folds`` deals them."""
    return with_folds(train, k, label_col, order_cols).select("encounter_key", label_col, "fold")
