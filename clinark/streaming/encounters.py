"""Encounter deliveries applied to the warehouse as they arrive.

Each micro-batch of delivered encounter rows goes through the same
insert-only load as a batch increment: unseen classes and codes extend their
lookups, new ids of known patients are appended after the current maximum
key, loaded ids never change.  The load skips ids that are already present,
so replaying a micro-batch after a restart changes nothing, and an id first
seen in one batch keeps that version when it arrives again later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans.warehouse import Warehouse, load_delivery
from ..sources.extracts import OTHER_SCHEMAS, conform_columns
from ..sources.store import stream_files


def run_encounter_stream(spark: SparkSession, deliveries_path: str, warehouse: Warehouse, checkpoint: str,
                         files_per_batch: int | None = None, until_done: bool = True) -> DataFrame:
    """Load every delivery under ``deliveries_path``; return the resulting encounter_dim."""
    stream = stream_files(spark, deliveries_path, files_per_batch)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        delivery = conform_columns(batch, OTHER_SCHEMAS["encounter_updates"])
        load_delivery(spark, warehouse, {"encounters": delivery})

    writer = stream.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    query = writer.trigger(availableNow=True).start() if until_done else writer.start()
    if until_done:
        query.awaitTermination()
    return warehouse.table("encounter_dim")
