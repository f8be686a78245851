"""Connected components of a link table, by rounds of joins.

Each round first hangs every larger neighbour of a row on the smallest id of
its neighbourhood, then every smaller one.  The links become stars around each
component's smallest id after a number of rounds that grows with the logarithm
of the longest chain.  Minima are aggregated before the shuffle, and joins may
be split, so a row with very many links does not sit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.scratch import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """For links (a, b) of integer ids: each linked id and the smallest id it can reach.

    Ids that only link to themselves, and null ids, do not appear.
    """
    a, b = (F.col(c).cast("long") for c in links.columns[:2])
    stars = materialize(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                        .filter("high <> low").distinct(), "links")
    state = None
    while True:
        # Each row's larger neighbours move to the least id around it ...
        around = (stars.selectExpr("high AS node", "low AS other").union(stars.selectExpr("low", "high"))
                  .groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least")))
        moved = (stars.join(around, F.col("low") == F.col("node"))
                 .select("high", F.col("least").alias("low")).distinct())
        # ... then the row itself and its smaller neighbours do.
        below = moved.groupBy("high").agg(F.min("low").alias("least"))
        stars = materialize(moved.join(below, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
                            .filter("high <> low").union(below).distinct(), "links")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state:
            return stars.select(F.col("high").alias("id"), F.col("low").alias("component")).union(
                stars.select("low", "low").distinct())
        state = now
