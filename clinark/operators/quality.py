"""Data-quality checks run before the warehouse is published.

Parquet enforces no primary, unique, not-null or foreign keys, so each rule is
a query that returns its violations; an empty result means the rule holds.
Integer keys are compared as bitmaps, texts as counts per distinct value, so a key
that fills a third of a table is one row by the time it reaches a shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.scratch import materialize
from .facts import FACTS
from .key_bitmaps import dangling_keys, key_bitmaps, repeated_keys
from .lookups import CODE_LOOKUPS, LABEL_LOOKUPS, PARTY_LOOKUPS, key_column

LABEL_LOOKUP_NAMES = tuple(LABEL_LOOKUPS) + tuple(PARTY_LOOKUPS)
CODE_LOOKUP_NAMES = tuple(CODE_LOOKUPS)


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def unique_rules() -> list[tuple[str, str]]:
    """(table, column) pairs whose non-NULL values must be unique."""
    rules = []
    for name in LABEL_LOOKUP_NAMES:
        rules += [(name, key_column(name)), (name, "description")]
    for name in CODE_LOOKUP_NAMES:
        rules += [(name, key_column(name)), (name, "code")]
    rules += [("patient_dim", "patient_key"), ("patient_dim", "patient_id"),
              ("encounter_dim", "encounter_key"), ("encounter_dim", "encounter_id")]
    rules += [(fact, f"{fact}_key") for fact in FACTS]
    rules += [("encounter_fact", "encounter_key")]
    return rules


def not_null_rules() -> list[tuple[str, str]]:
    """(table, column) pairs that must never be NULL."""
    rules = []
    for name in LABEL_LOOKUP_NAMES:
        rules += [(name, key_column(name)), (name, "description")]
    for name in CODE_LOOKUP_NAMES:
        rules += [(name, key_column(name)), (name, "code")]
    rules += [("patient_dim", c) for c in ("patient_key", "patient_id", "gender_key", "race_key", "ethnicity_key")]
    rules += [("encounter_dim", c) for c in ("encounter_key", "encounter_id", "patient_key", "organization_key",
                                             "provider_key", "payer_key", "encounter_class_key",
                                             "encounter_code_key", "reason_code_key")]
    for fact, (_, _, code_key, _) in FACTS.items():
        rules += [(fact, c) for c in (f"{fact}_key", "patient_key", "encounter_key", code_key)]
    rules += [("encounter_fact", "encounter_key"), ("encounter_fact", "patient_key")]
    return rules


def reference_rules() -> list[tuple[str, str, str, str]]:
    """The 19 references: (child table, column, parent table, parent key)."""
    rules = [("patient_dim", f"{d}_key", f"{d}_dim", f"{d}_key") for d in ("gender", "race", "ethnicity")]
    rules.append(("encounter_dim", "patient_key", "patient_dim", "patient_key"))
    rules += [("encounter_dim", f"{d}_key", f"{d}_dim", f"{d}_key")
              for d in ("organization", "provider", "payer", "encounter_class", "encounter_code", "reason_code")]
    for fact, (_, lookup, code_key, _) in FACTS.items():
        rules += [(fact, "patient_key", "patient_dim", "patient_key"),
                  (fact, "encounter_key", "encounter_dim", "encounter_key"),
                  (fact, code_key, lookup, code_key)]
    return rules


def key_columns(tables: dict[str, DataFrame], unique: list[tuple[str, str]],
                references: list[tuple[str, str, str, str]]) -> list[tuple[str, str]]:
    """The integer columns that these rules look at, each once."""
    columns = unique + [r[:2] for r in references] + [r[2:] for r in references]
    return [c for c in dict.fromkeys(columns) if not _is_text(tables, c)]


def _is_text(tables: dict[str, DataFrame], column: tuple[str, str]) -> bool:
    return isinstance(tables[column[0]].schema[column[1]].dataType, T.StringType)


def _by_table(columns: list[tuple[str, str]]) -> dict[str, list[str]]:
    out: dict[str, list[str]] = {}
    for table, column in columns:
        out.setdefault(table, []).append(column)
    return out


def _repeated_texts(tables: dict[str, DataFrame], columns: list[tuple[str, str]]) -> list[DataFrame]:
    """Non-NULL texts that occur more than once, counted before they are shuffled."""
    return [tables[table].where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value"))
            .agg(F.count("*").alias("occurrences")).where("occurrences > 1")
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("columns"), "value", "occurrences")
            for table, column in columns]


def check_unique(tables: dict[str, DataFrame], rules: list[tuple[str, str]] | None = None,
                 bitmaps: DataFrame | None = None) -> DataFrame:
    """``(table_name, columns, value, occurrences)`` for every repeated non-NULL value.

    Integer keys are checked as bitmaps; ``bitmaps`` may hold them already.
    """
    rules = rules or unique_rules()
    texts = [r for r in rules if _is_text(tables, r)]
    keys = [r for r in rules if r not in texts]
    found = _repeated_texts(tables, texts)
    repeated = repeated_keys(tables, bitmaps or key_bitmaps(tables, keys), keys) if keys else None
    if repeated is not None:
        found.append(repeated.select("table_name", F.col("column_name").alias("columns"), F.col("key").cast("string").alias("value"),
                                     F.col("count").alias("occurrences")))
    return _union_all(found) if found else _nothing(tables, "table_name string, columns string, value string, occurrences bigint")


def _nothing(tables: dict[str, DataFrame], schema: str) -> DataFrame:
    return next(iter(tables.values())).sparkSession.createDataFrame([], schema)


def check_not_null(tables: dict[str, DataFrame], rules: list[tuple[str, str]] | None = None) -> DataFrame:
    """``(table_name, column_name, nulls)`` for every rule, one row per rule even when clean.

    Each table is scanned once and sends only its counts on.
    """
    frames = []
    for table, names in _by_table(rules or not_null_rules()).items():
        counts = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in names])
        pairs = ", ".join(f"'{c}', `{c}`" for c in names)
        frames.append(counts.select(F.lit(table).alias("table_name"),
                                    F.expr(f"stack({len(names)}, {pairs})").alias("column_name", "nulls")))
    return _union_all(frames)


def check_references(tables: dict[str, DataFrame], rules: list[tuple[str, str, str, str]] | None = None,
                     bitmaps: DataFrame | None = None) -> DataFrame:
    """``(table_name, column_name, value, count)`` for keys that point at no parent row.

    Child and parent keys are compared as bitmaps; ``bitmaps`` may hold them already.
    """
    rules = rules or reference_rules()
    if bitmaps is None:
        bitmaps = materialize(key_bitmaps(tables, key_columns(tables, [], rules)), "key_bitmaps")
    dangling = dangling_keys(tables, bitmaps, rules)
    if dangling is None:
        return _nothing(tables, "table_name string, column_name string, value bigint, count bigint")
    return dangling.withColumnRenamed("key", "value")


# Text beyond this length is compared by its SHA-256 when values are counted.
WHOLE_TEXT_MAX = 64


def column_profile(tables: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """``(schema_name, table_name, column_name, row_count, filled, distinct_values)`` per column.

    ``tables`` maps (schema, table) to its rows.  Values are counted first, so
    a column's distinct values are the rows that are left of it.  Columns of
    empty tables are listed with zeros.
    """
    frames, listed = [], []
    for (schema, table), df in tables.items():
        listed += [(schema, table, c.lower()) for c in df.columns]
        values = ", ".join(f"'{c.lower()}', cast(`{c}` as string)" for c in df.columns)
        frames.append(df.select(F.lit(schema).alias("schema_name"), F.lit(table).alias("table_name"),
                                F.expr(f"stack({len(df.columns)}, {values})").alias("column_name", "text")))
    column = ["schema_name", "table_name", "column_name"]
    value = F.when(F.length("text") > WHOLE_TEXT_MAX, F.sha2("text", 256)).otherwise(F.col("text"))
    counted = _union_all(frames).groupBy(*column, value.alias("value")).count().groupBy(column).agg(
        F.sum("count").alias("row_count"), F.sum(F.when(F.col("value").isNotNull(), F.col("count"))).alias("filled"),
        F.count("value").alias("distinct_values"))
    every = counted.sparkSession.createDataFrame(listed, ", ".join(f"{c} string" for c in column))
    return every.join(counted, column, "left").na.fill(0)


# Inclusive bounds of the feature columns: table types and the scoring form.
FEATURE_BOUNDS = {
    "age_at_encounter": (0, 120),
    "num_meds": (0, 100),
    "num_procedures": (0, 50),
    "chronic_dx_count": (0, 65535),
    "gender_key": (0, 255),
    "race_key": (0, 255),
    "ethnicity_key": (0, 255),
}


def check_ranges(features: DataFrame, bounds: dict[str, tuple[int, int]] = FEATURE_BOUNDS,
                 key_col: str = "encounter_key") -> DataFrame:
    """``(encounter_key, column_name, value)`` for non-NULL values outside their bounds."""
    columns = list(bounds)
    stacked = F.expr("stack({n}, {pairs})".format(
        n=len(columns), pairs=", ".join(f"'{c}', cast(`{c}` as bigint)" for c in columns)))
    long = features.select(key_col, stacked.alias("column_name", "value"))
    outside = None
    for column, (lo, hi) in bounds.items():
        term = (F.col("column_name") == column) & ~F.col("value").between(lo, hi)
        outside = term if outside is None else outside | term
    return long.where(F.col("value").isNotNull() & outside)


def audit_tables(spark: SparkSession, store, names: list[str], layer: str = "staging") -> DataFrame:
    """One row per name: ``<layer>.<name>``, whether it can be read, and its row count.

    A missing or unreadable table is reported (row_count NULL), never raised.
    """
    rows = []
    for name in names:
        try:
            count = store.read(layer, name).count()
            rows.append((f"{layer}.{name}", True, int(count)))
        except Exception:
            rows.append((f"{layer}.{name}", False, None))
    return spark.createDataFrame(rows, "table_name string, exists boolean, row_count bigint")


def staging_orphans(sources: dict[str, DataFrame]) -> DataFrame:
    """Rows the load will drop: ``(table_name, reason, row_count)`` with positive counts.

    Events are first counted per referenced id (one row per distinct id), and
    only those counts meet the id lists, so a hot id costs one row.
    """
    patient_ids = sources["patients"].select(F.col("id").alias("_id")).distinct()
    encounter_ids = sources["encounters"].select(F.col("id").alias("_id")).distinct()

    def unresolved(df: DataFrame, column: str, ids: DataFrame) -> DataFrame:
        counted = df.groupBy(F.col(column).alias("_ref")).count()
        return (counted.join(ids, F.col("_ref") == F.col("_id"), "left_anti")
                .agg(F.sum("count").alias("row_count")))

    frames = [unresolved(sources["encounters"], "patient", patient_ids)
              .select(F.lit("encounters").alias("table_name"), F.lit("unknown_patient").alias("reason"), "row_count")]
    for table in ("conditions", "medications", "procedures"):
        df = sources[table]
        frames.append(unresolved(df, "patient", patient_ids)
                      .select(F.lit(table).alias("table_name"), F.lit("unknown_patient").alias("reason"), "row_count"))
        frames.append(unresolved(df, "encounter", encounter_ids)
                      .select(F.lit(table).alias("table_name"), F.lit("unknown_encounter").alias("reason"),
                              "row_count"))
        frames.append(df.agg(F.count_if(F.col("code").isNull()).alias("row_count"))
                      .select(F.lit(table).alias("table_name"), F.lit("null_code").alias("reason"), "row_count"))
    out = _union_all(frames)
    return out.where(F.col("row_count") > 0).select("table_name", "reason",
                                                    F.col("row_count").cast("bigint").alias("row_count"))


def preview_rows(frames: dict[str, DataFrame], n: int = 2) -> DataFrame:
    """Up to ``n`` rows of each table as ``(table_name, row_json)``, NULLs written as null."""
    out = []
    for name, df in frames.items():
        out.append(df.limit(n).select(
            F.lit(name).alias("table_name"),
            F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"}).alias("row_json")))
    return _union_all(out)
