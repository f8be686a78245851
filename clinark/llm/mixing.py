"""Mixing sources to target weights by temperature.

A source's weight is its share of all tokens, as the tokenizer counts them,
raised to an exponent and normalised.  At 1 the sources keep their shares; towards
0 they become equal, and above 1 the large ones gain.  The exponent is the smallest
one that keeps the mix's entropy under a target and reads no source more often than
a limit.  The weights are then realised:
a source's documents are dealt into blocks, each pass over the source takes its
blocks in a new pseudo-random order, and the last pass stops at the budget.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.scratch import materialize
from .tokens import KNOWN_PIECES, count_tokens

PASSES = 2.0            # most often that a source is read
EVENNESS = 0.95         # most entropy of the mix, as a share of that of equal weights
BLOCK_TOKENS = 100_000  # tokens of a block, about
LARGEST = 8.0           # exponent at which all but the largest source has all but vanished
STEPS, PARTS = 10, 8    # rounds of bisection, each narrowing the exponent's range to one of so many parts


@dataclass(frozen=True)
class Mix:
    """A source with a share p of the tokens is read scale * p ** (exponent - 1) times."""
    exponent: float
    scale: float
    total: int

    def passes(self, tokens: Column) -> Column:
        """How often to read a source; one without tokens is read once."""
        share = tokens / F.lit(float(max(self.total, 1)))
        return F.when(tokens > 0, F.lit(self.scale) * share ** (self.exponent - 1)).otherwise(1.0)


def solve_mix(sources: DataFrame, budget: int | None = None, passes: float = PASSES, evenness: float = EVENNESS) -> Mix:
    """Bisect the exponent for ``sources``, one row each with its ``tokens``.

    ``budget`` is the number of tokens to train on; by default it is the least
    that reads every source in full.  If no exponent keeps to both limits, the
    sources keep their shares.  Only sums over the sources reach the driver.
    """
    sources = sources.filter("tokens > 0")
    total, count, most, least = sources.agg(F.sum("tokens"), F.count("*"), F.max("tokens"), F.min("tokens")).first()
    if not count:
        return Mix(1.0, 1.0, 0)
    share = F.col("tokens") / F.lit(float(total))

    def scales(exponents: list[float]) -> list[tuple[float, bool, bool]]:
        """For each exponent its scale, and whether the mix keeps to the entropy and to the passes."""
        sums = [s for a in exponents for s in
                (F.sum(share ** a), F.sum(share ** a * F.log(share)), F.max(share ** (a - 1)))]
        row, out = sources.agg(*sums).first(), []
        for i, a in enumerate(exponents):
            norm, logs, oftenest = row[3 * i:3 * i + 3]
            scale = budget / total / norm if budget else ((most if a <= 1 else least) / total) ** (1 - a)
            entropy = log(norm) - a * logs / norm
            out.append((scale, entropy <= evenness * log(count) + 1e-9, scale * oftenest <= passes + 1e-9))
        return out

    def smallest(low: float, high: float, good: Callable[[tuple], bool]) -> float:
        for _ in range(STEPS):
            grid = [low + (high - low) * i / PARTS for i in range(PARTS + 1)]
            at = next((i for i, found in enumerate(scales(grid)) if good(found)), PARTS)
            low, high = grid[max(at - 1, 0)], grid[at]
        return high

    exponent = smallest(0.0, 1.0, lambda found: found[1] and found[2])
    if exponent == 1.0:  # perhaps the entropy must fall below that of the shares
        exponent = smallest(1.0, LARGEST, lambda found: found[1])
    scale, *kept = scales([exponent])[0]
    return Mix(exponent, scale, total) if all(kept) else Mix(1.0, scales([1.0])[0][0], total)


def count_by_source(docs: DataFrame, tokenizer_path: str, known_pieces: int = KNOWN_PIECES) -> DataFrame:
    """doc_id, source and tokens of every whole text."""
    keyed = docs.select(F.struct("doc_id", "source").alias("doc_id"), "text")
    return count_tokens(keyed, tokenizer_path, known_pieces=known_pieces).select("doc_id.doc_id", "doc_id.source", F.col("n_tokens").alias("tokens"))


def _source(column: str = "source") -> Column:
    """The source as a key that null has as well."""
    return F.coalesce(F.concat(F.lit("="), column), F.lit(""))


def _block(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), blocks)


def plan_blocks(counted: DataFrame, budget: int | None = None, passes: float = PASSES,
                evenness: float = EVENNESS) -> DataFrame:
    """The blocks to read: source_key, blocks (of the source), block, pass and place.

    ``place`` runs from 0 to 1 over the whole training run, for each source
    alike, so rows sorted by it hold the target weights throughout.
    """
    sources = materialize(counted.groupBy(_source().alias("source_key")).agg(F.sum("tokens").alias("tokens")), "sources")
    mix = solve_mix(sources, budget, passes, evenness)
    sources = (sources.withColumn("blocks", F.ceil((F.col("tokens") + 1) / BLOCK_TOKENS))
               .withColumn("passes", mix.passes(F.col("tokens"))))
    blocks = (counted.withColumn("source_key", _source()).join(sources.select("source_key", "blocks"), "source_key")
              .groupBy("source_key", "blocks", _block(F.col("blocks")).alias("block")).agg(F.sum("tokens").alias("own")))
    order = (blocks.join(sources.select("source_key", "tokens", "passes"), "source_key")
             .withColumn("pass", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil("passes"), F.lit(1)).cast("int") - 1)))
             .withColumn("key", F.xxhash64("source_key", "block", "pass"))
             .withColumn("part", F.shiftright("key", 56)))
    # A source's order is added up in parts, so that no task gets all blocks of a large source.
    parts = (order.groupBy("source_key", "pass", "part").agg(F.sum("own").alias("sum"))
             .withColumn("before", F.sum("sum").over(Window.partitionBy("source_key", "pass").orderBy("part")) - F.col("sum")))
    within = Window.partitionBy("source_key", "pass", "part").orderBy("key", "block")
    read = F.col("before") + F.sum("own").over(within) - F.col("own")
    done = F.col("pass") + read / F.greatest("tokens", F.lit(1))
    return (order.join(parts.drop("sum"), ["source_key", "pass", "part"]).withColumn("done", done)
            .filter("done < passes").select("source_key", "blocks", "block", "pass", (F.col("done") / F.col("passes")).alias("place")))


def mix_sources(docs: DataFrame, tokenizer_path: str, budget: int | None = None, passes: float = PASSES,
                evenness: float = EVENNESS) -> DataFrame:
    """The training schedule: doc_id, source, tokens, pass (from 0) and place for each reading of a document.

    A null source counts as a source of its own, and null and empty texts as
    documents without tokens.  Rows that repeat an id are all scheduled.
    """
    counted = materialize(count_by_source(docs, tokenizer_path), "tokens")
    return _schedule(counted, plan_blocks(counted, budget, passes, evenness)).select(
        "doc_id", "source", "tokens", "pass", "place")


def _schedule(docs: DataFrame, blocks: DataFrame) -> DataFrame:
    totals = blocks.select("source_key", "blocks").distinct()
    return (docs.withColumn("source_key", _source()).join(totals, "source_key")
            .withColumn("block", _block(F.col("blocks"))).drop("blocks")
            .join(blocks.drop("blocks"), ["source_key", "block"]))


def repeat_by_mix(docs: DataFrame, tokenizer_path: str, budget: int | None = None, passes: float = PASSES,
                  evenness: float = EVENNESS, known_pieces: int = KNOWN_PIECES) -> DataFrame:
    """The documents with their columns unchanged, one row for each time that the mix reads them."""
    counted = materialize(count_by_source(docs, tokenizer_path, known_pieces), "tokens")
    blocks = plan_blocks(counted, budget, passes, evenness)
    copies = (_schedule(counted.select("doc_id", "source").distinct(), blocks)
              .groupBy("doc_id", F.col("source_key")).agg(F.count("*").alias("copies")))
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (_source("row.source") == F.col("source_key"))
    return rows.join(copies, same).select("row", F.expr("explode(sequence(1, copies))")).select("row.*")
