"""User SQL over warehouse tables, with named parameters bound by Spark.

Parameters travel as typed literals (``spark.sql(sql, args=...)``), never by
string formatting, so a parameter value cannot change the statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .warehouse import WAREHOUSE_TABLES, Warehouse


def register_views(warehouse: Warehouse, names=WAREHOUSE_TABLES) -> list[str]:
    """Expose warehouse tables as temporary views named after the tables."""
    for name in names:
        warehouse.table(name).createOrReplaceTempView(name)
    return list(names)


def run_query(spark: SparkSession, warehouse: Warehouse, sql: str, params: dict | None = None) -> DataFrame:
    """Run parameterised SQL (``:name`` markers) over the warehouse tables."""
    register_views(warehouse)
    return spark.sql(sql, args=params or {})
