"""Lineage cuts: intermediate results written to the shared checkpoint folder.

``DataFrame.checkpoint`` computes its input twice (once to count, once to
write) unless it is cached first.  Writing the rows once as Parquet under the
cluster's ``spark.checkpoint.dir`` and scanning them back gives the same
guarantee, a short lineage that survives the loss of an executor, at the cost
of a single job.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from ..session import scratch_root


def materialize(df: DataFrame, label: str = "tmp", **options) -> DataFrame:
    """Write ``df`` once to the shared scratch folder, with the writer's ``options``, and return a scan of it."""
    spark = df.sparkSession
    path = f"{scratch_root(spark)}/materialized/{label}-{uuid.uuid4().hex}"
    df.write.options(**options).parquet(path)
    return spark.read.parquet(path)
