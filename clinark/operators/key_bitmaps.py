"""Checks of integer keys by bitmaps: one row for every 32,768 keys in place of one per key.

A column's keys are set as bits, bucket by bucket.  A bucket with fewer bits
than rows holds a repeated key, and one with bits that its parent lacks holds a
key that points nowhere.  Only buckets that fail are searched for the values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COLUMN = ["table_name", "column_name"]


def stack_keys(tables: dict[str, DataFrame], columns: list[tuple[str, str]]) -> DataFrame:
    """``(table_name, column_name, bucket, key)`` for every non-NULL key; each table is scanned once."""
    frames = []
    for table in dict.fromkeys(t for t, _ in columns):
        names = [c for t, c in columns if t == table]
        keys = ", ".join(f"'{c}', cast(`{c}` as bigint)" for c in names)
        frames.append(tables[table].select(F.lit(table).alias("table_name"), F.expr(f"stack({len(names)}, {keys})").alias("column_name", "key")))
    return (reduce(DataFrame.unionByName, frames).where("key IS NOT NULL")
            .select(*COLUMN, F.bitmap_bucket_number("key").alias("bucket"), "key"))


def key_bitmaps(tables: dict[str, DataFrame], columns: list[tuple[str, str]]) -> DataFrame:
    """``(table_name, column_name, bucket, filled, bits)``: rows with a key of the bucket, and the keys as bits."""
    return stack_keys(tables, columns).groupBy(*COLUMN, "bucket").agg(
        F.count("*").alias("filled"), F.bitmap_construct_agg(F.bitmap_bit_position("key")).alias("bits"))


def _counted(tables: dict[str, DataFrame], buckets: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """How often each key of the given ``buckets`` occurs."""
    return stack_keys(tables, columns).join(buckets, [*COLUMN, "bucket"], "left_semi").groupBy(*COLUMN, "key").count()


def repeated_keys(tables: dict[str, DataFrame], bitmaps: DataFrame, columns: list[tuple[str, str]]) -> DataFrame | None:
    """``(table_name, column_name, key, count)`` of keys that occur more than once; None if there are none."""
    wanted = F.broadcast(bitmaps.sparkSession.createDataFrame(columns, "table_name string, column_name string"))
    failed = (bitmaps.where(F.col("filled") > F.bitmap_count("bits")).join(wanted, COLUMN, "left_semi")
              .select(*COLUMN, "bucket"))
    affected = [tuple(r) for r in failed.select(*COLUMN).distinct().collect()]
    return _counted(tables, failed, affected).where("count > 1") if affected else None


def dangling_keys(tables: dict[str, DataFrame], bitmaps: DataFrame, rules: list[tuple[str, str, str, str]]) -> DataFrame | None:
    """``(table_name, column_name, key, count)`` of child keys that no parent row has; None if there are none.

    ``rules`` are (child table, column, parent table, parent key).
    """
    mapping = F.broadcast(bitmaps.sparkSession.createDataFrame(rules, "table_name string, column_name string, parent string, parent_key string"))
    children = bitmaps.join(mapping, COLUMN).select(*COLUMN, "bucket", "bits", F.lit(0).alias("held"))
    parents = (bitmaps.withColumnsRenamed({"table_name": "parent", "column_name": "parent_key"}).join(mapping, ["parent", "parent_key"])
               .select(*COLUMN, "bucket", "bits", F.bitmap_count("bits").alias("held")))
    failed = (children.unionByName(parents).groupBy(*COLUMN, "bucket")
              .agg(F.bitmap_or_agg("bits").alias("bits"), F.sum("held").alias("held"))
              .where(F.bitmap_count("bits") > F.col("held")).select(*COLUMN, "bucket"))
    affected = {tuple(r) for r in failed.select(*COLUMN).distinct().collect()}
    broken = [r for r in rules if r[:2] in affected]
    if not broken:
        return None
    counted = _counted(tables, failed, [r[:2] for r in broken])
    known = stack_keys(tables, list(dict.fromkeys(r[2:] for r in broken))).select(
        F.col("table_name").alias("parent"), F.col("column_name").alias("parent_key"), "key")
    return (counted.join(mapping, COLUMN).join(known, ["parent", "parent_key", "key"], "left_anti")
            .select(*COLUMN, "key", "count"))
