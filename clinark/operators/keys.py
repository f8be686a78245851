"""Dense surrogate keys that do not depend on partitioning (global rank).

A plain ``row_number()`` over an un-partitioned window would rank every row
in one task, and ``monotonically_increasing_id`` changes with the partition
layout.  Instead the rows are range-partitioned by all ordering columns, sorted
within their range and written once, numbered in that order.  A key is the count of
all rows in earlier ranges plus the row's place in its own.  Ranges are ordered, so the
result equals a global rank by the ordering columns; where they are cut only
decides balance, never the keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.scratch import materialize


def assign_keys(df: DataFrame, order_cols: list[str] | str, key_col: str, offset: int = 0,
                key_type: str = "bigint", ranges: int | None = None, keep: list[str] | None = None) -> DataFrame:
    """Add ``key_col`` = ``offset`` + dense rank (1, 2, ...) by ``order_cols``.

    ``df`` must hold distinct rows under ``order_cols`` (ties would be broken
    arbitrarily).  Order is ascending with NULLs last; strings compare in
    binary (UTF-8 byte) order.  There are as many ranges as shuffle partitions
    unless ``ranges`` says otherwise.  ``keep`` names the columns wanted beside
    the key, by default all; others are not written.
    """
    order_cols = [order_cols] if isinstance(order_cols, str) else list(order_cols)
    order = [F.col(c).asc_nulls_last() for c in order_cols]
    dealt = df.repartitionByRange(ranges, *order) if ranges else df.repartitionByRange(*order)
    kept = df.columns if keep is None else keep
    ranged = materialize(dealt.sortWithinPartitions(*order).select(
        *kept, F.spark_partition_id().alias("_range"), F.monotonically_increasing_id().alias("_place")), key_col)
    # One row per range, so one task can add them up and every task can hold them.
    starts = ranged.groupBy("_range").agg(F.count("*").alias("_rows"), F.min("_place").alias("_first")).select(
        "_range", "_first", (F.sum("_rows").over(Window.orderBy("_range")) - F.col("_rows")).alias("_before"))
    return (ranged.join(F.broadcast(starts), "_range")
            .withColumn(key_col, (F.lit(offset + 1) + F.col("_before") + F.col("_place") - F.col("_first")).cast(key_type))
            .select(*kept, key_col))


def max_key(df: DataFrame | None, key_col: str) -> int:
    """Current largest key of a keyed table (0 when absent or empty)."""
    if df is None:
        return 0
    value = df.agg(F.max(key_col)).collect()[0][0]
    return int(value) if value is not None else 0
