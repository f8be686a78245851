"""Join patterns of the warehouse load: lookups, hot-key splitting, anti-joins.

Broadcasting is used only behind an explicit size check of the small side;
above the limit the same join runs as a shuffle join.  Joins whose probe side
may be dominated by one key (a patient holding a large share of all events)
split the hot keys out and join them against a broadcast copy of just those
dimension rows, so no task receives a third of the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.scratch import materialize

# Largest lookup that is broadcast to every executor.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 1 << 30
# A key with fewer rows than this is never split out.
HOT_KEY_ROWS = 100_000
# Keys a frequent-items sketch tracks for each task; its counts are too high by a sixth of a task's rows at most.
TRACKED_PER_TASK = 16
MOST_TRACKED = 1_000_000


def small_enough(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and ``max_bytes`` of text."""
    text = [F.coalesce(F.octet_length(name), F.lit(0)) for name, kind in df.dtypes if kind == "string"]
    rows, size = df.agg(F.count("*"), F.coalesce(F.sum(sum(text, F.lit(0))), F.lit(0))).first()
    return rows <= max_rows and size <= max_bytes


def maybe_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                    known_rows: int | None = None) -> DataFrame:
    """Broadcast hint for ``df`` if its checked size allows, else ``df`` as is.

    ``known_rows`` is a size from ``lookups.lookup_rows``, which counts long texts as more rows.
    """
    rows_ok = known_rows <= max_rows if known_rows is not None else small_enough(df, max_rows)
    return F.broadcast(df) if rows_ok else df


def lookup_join(df: DataFrame, lookup: DataFrame, left_on: str, right_on: str, key_col: str,
                default: int = 0, known_rows: int | None = None) -> DataFrame:
    """Left join ``df`` to ``lookup`` on exact text; NULL or unmatched gives ``default``.

    ``lookup`` must be unique on ``right_on`` so no row of ``df`` multiplies.
    """
    right = lookup.select(F.col(right_on).alias("_lk_value"), F.col(key_col).alias("_lk_key"))
    joined = df.join(maybe_broadcast(right, known_rows=known_rows),
                     df[left_on] == F.col("_lk_value"), "left")
    return (joined.withColumn(key_col, F.coalesce(F.col("_lk_key"), F.lit(default)).cast("int"))
            .drop("_lk_value", "_lk_key"))


def hot_keys(source: DataFrame, column: str, tasks: int | None = None, least: int = HOT_KEY_ROWS) -> list:
    """Values of ``column`` with more rows than one of ``tasks`` gets on average.

    One pass keeps a frequent-items sketch per partition and merges them.  Every
    such value is found; one with at least five sixths of those rows may be
    reported as well.  The list is bounded by the number of tasks, by default
    that of shuffle partitions.
    """
    tasks = min(tasks or int(source.sparkSession.conf.get("spark.sql.shuffle.partitions")), MOST_TRACKED // TRACKED_PER_TASK)
    top = F.expr(f"approx_top_k(`{column}`, {2 * tasks}, {TRACKED_PER_TASK * tasks})")
    rows, found = source.select(column).agg(F.count("*"), top).first()
    return [item["item"] for item in found or [] if item["item"] is not None and item["count"] > max(rows / tasks, least)]


def split_hot_join(probe: DataFrame, dim: DataFrame, probe_col: str, dim_col: str,
                   hot: list, how: str = "inner") -> DataFrame:
    """Equi-join ``probe`` to the key-unique ``dim``, hot keys apart.

    Rows of ``probe`` whose key is in ``hot`` join a broadcast copy of the
    (at most ``len(hot)``) matching dimension rows; the rest use a shuffle join
    in which no key is large.  ``how`` is ``inner`` or ``left``.
    """
    def condition(left: DataFrame, right: DataFrame) -> Column:
        return left[probe_col] == right[dim_col]

    if not hot:
        return probe.join(dim, condition(probe, dim), how)
    is_hot = F.col(probe_col).isin(hot)
    hot_dim = dim.where(F.col(dim_col).isin(hot))
    hot_part = probe.where(is_hot)
    cold_part = probe.where(~is_hot | F.col(probe_col).isNull())
    return (hot_part.join(F.broadcast(hot_dim), condition(hot_part, hot_dim), how)
            .unionByName(cold_part.join(dim, condition(cold_part, dim), how)))


def new_rows(delivery: DataFrame, loaded: DataFrame | None, keys: list[str] | dict[str, str]) -> DataFrame:
    """Rows of ``delivery`` whose key is not loaded yet; ``keys`` as in ``not_in_target``.

    The delivery is written once.  If its keys are few, they are sent to the
    loaded rows, which stay where they lie: only those that match are shuffled.
    """
    if loaded is None:
        return delivery
    delivery = materialize(delivery, "delivery")
    pairs = dict(zip(keys, keys)) if isinstance(keys, list) else dict(keys)
    asked = delivery.select(*[F.col(left).alias(right) for left, right in pairs.items()]).distinct()
    if small_enough(asked):
        loaded = loaded.select(*pairs.values()).join(F.broadcast(asked), list(pairs.values()), "left_semi")
    return not_in_target(delivery, loaded, keys)


def not_in_target(df: DataFrame, target: DataFrame | None, keys: list[str] | dict[str, str]) -> DataFrame:
    """Rows of ``df`` whose key is absent from ``target`` (``NOT EXISTS``).

    ``keys`` maps columns of ``df`` to columns of ``target`` (a list when the
    names agree).  With no target every row is new.
    """
    if target is None:
        return df
    pairs = dict(zip(keys, keys)) if isinstance(keys, list) else dict(keys)
    right = target.select(*[F.col(t).alias(f"_t_{i}") for i, t in enumerate(pairs.values())]).distinct()
    condition = None
    for i, left in enumerate(pairs):
        term = df[left] == right[f"_t_{i}"]
        condition = term if condition is None else condition & term
    return df.join(right, condition, "left_anti")
