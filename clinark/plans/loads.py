"""Warehouses kept at a path of the caller's: built from files, then loaded with later deliveries.

Everything is written below that path, so a later application opens the same
warehouse with ``open_warehouse`` and goes on where the last one stopped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.facts import FACTS, star_join
from ..operators.keys import max_key
from ..operators.quality import column_profile
from ..session import apply_defaults
from ..sources.extracts import ingest_directory, read_staging
from ..sources.store import TableStore
from .warehouse import DIMENSIONS, FACT_NAMES, Warehouse, build_warehouse, layer_of, load_delivery, refresh_features

# Quoted values may hold quotes, written twice, and line breaks.  Nothing between
# two commas is NULL and "" is empty text, which the reader tells apart only if
# its sign for NULL is not empty.
CSV_OPTIONS = {"multiLine": True, "escape": '"', "nullValue": "\u0000"}


def open_warehouse(spark: SparkSession, path: str) -> Warehouse:
    """The warehouse saved at ``path``."""
    return Warehouse(TableStore(spark, path))


def build_from_csv(spark: SparkSession, folder: str, path: str) -> DataFrame:
    """Stage every CSV file of ``folder``, build the warehouse from staging, and profile all stored columns.

    Files are named ``<table>.csv`` and have a header row.  Returns one row per
    column: schema_name, table_name, column_name, row_count, filled and
    distinct_values.  A rerun replaces all tables.
    """
    apply_defaults(spark)
    store = TableStore(spark, path)
    staged = [r.table_name for r in ingest_directory(spark, folder, store, **CSV_OPTIONS).collect()]
    build_warehouse(spark, read_staging(store), store)
    tables = {("staging", name): store.read("staging", name) for name in staged}
    return column_profile(tables | {(layer_of(name), name): df for name, df in Warehouse(store).tables().items()})


def load_deliveries(spark: SparkSession, deliveries: list[dict[str, DataFrame]], path: str) -> DataFrame:
    """Build the warehouse at ``path`` from the first delivery and load the others into it, one by one.

    The feature table is then brought up to date for all encounters.  Returns
    each row of the dimensions and facts with the delivery that inserted it.
    """
    apply_defaults(spark)
    build_warehouse(spark, deliveries[0], TableStore(spark, path))
    latest = []
    for delivery in deliveries[1:]:
        warehouse = open_warehouse(spark, path)
        latest.append({name: max_key(warehouse.table(name), _key(name)) for name in DIMENSIONS + FACT_NAMES})
        load_delivery(spark, warehouse, delivery)
    warehouse = open_warehouse(spark, path)
    if latest:
        refresh_features(spark, warehouse)
    return inserted_rows(warehouse, latest)


def _key(table: str) -> str:
    return f"{table}_key" if table in FACTS else table.replace("_dim", "_key")


def inserted_rows(warehouse: Warehouse, latest: list[dict[str, int]]) -> DataFrame:
    """Rows of patient_dim, encounter_dim and the facts, with the number of the delivery that inserted them.

    ``latest`` holds each table's largest key before the second delivery, the
    third, and so on: keys only grow, so they tell the deliveries apart.
    """
    patients, visits = (warehouse.table(name) for name in DIMENSIONS)

    def listed(table: str, df: DataFrame, patient: Column, encounter: Column, code: Column, start: Column) -> DataFrame:
        key = F.col(_key(table))
        delivery = sum((F.when(key > keys[table], 1).otherwise(0) for keys in latest), F.lit(1))
        return df.select(F.lit(table).alias("table_name"), key.cast("bigint").alias("row_key"), patient.alias("patient_id"),
                         encounter.alias("encounter_id"), code.alias("code"), start.alias("start_date"),
                         delivery.cast("int").alias("delivery"))

    text, none = F.lit(None).cast("string"), F.lit(None).cast("date")
    frames = [listed("patient_dim", patients, F.col("patient_id"), text, text, none),
              listed("encounter_dim", visits.join(patients.select("patient_key", "patient_id"), "patient_key"),
                     F.col("patient_id"), F.col("encounter_id"), text, F.col("start_date"))]
    for fact, (_, lookup, _, prefix) in FACTS.items():
        rows = star_join(fact, warehouse.table(fact), visits, patients, warehouse.table(lookup))
        frames.append(listed(fact, rows, F.col("patient_id"), F.col("encounter_id"), F.col("code"),
                             F.col(f"{prefix}_start_date")))
    return reduce(DataFrame.unionByName, frames)
