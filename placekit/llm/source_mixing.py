"""Mixes the sources of a corpus to temperature-scaled weights within a token budget.

Only DataFrame functions are used. A source with the share p of all tokens gets a
weight in proportion to p ** exponent: 1 keeps the shares, 0 makes them equal. The
exponent is found by bisection. Each source's documents are dealt into blocks by a
hash, and every pass over a source takes its blocks in a new order until its part of
the budget is used up.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placekit.session import parquet_store

# Words stand for tokens.
TOKENS = r"regexp_count(text, '[^ \\t\\n\\x0B\\f\\r]+')"
BLOCKS = 64
# A plan of at most so many rows (about 100 bytes each) is sent to every task.
SMALL_PLAN = 100_000
STEPS = 40


def _measures(totals: DataFrame, exponent: float, budget: float) -> tuple[float, float, float]:
    """Sum of the powers of all shares; entropy of the weights; passes over the most repeated source."""
    power, norm = F.pow("share", F.lit(exponent)), F.sum(F.pow("share", F.lit(exponent)))
    total, logs, most = totals.agg(norm, F.sum(power * F.log(power)), F.max(power / F.col("tokens"))).first()
    return total, math.log(total) - logs / total, most * budget / total


def find_exponent(totals: DataFrame, budget: float, entropy: float | None, repeats: float) -> float:
    """The lowest exponent from 0 to 1 with at most this entropy (in nats) and so many passes."""
    low, high = 0.0, 1.0
    for _ in range(STEPS):
        middle = (low + high) / 2 if _ else 0.0
        _, spread, passes = _measures(totals, middle, budget)
        if passes <= repeats and (entropy is None or spread <= entropy):
            high = middle
        else:
            low = middle
        if high - low < 1e-6:
            break
    return high


def mix_sources(docs: DataFrame, budget: int | None = None, entropy: float | None = None,
                repeats: float = 4.0, seed: int = 0) -> DataFrame:
    """Draws documents so that the sources come in temperature-scaled proportions.

    docs needs doc_id, source and text. budget is in tokens (words), all tokens of docs if
    None. The mix is as even as a limit on its entropy (in nats) and the
    limit on passes over one source allow; if even the given shares break a limit, they are kept.

    Returns the columns of docs, once for each time that a document is drawn, with mix_pass (0 for
    the first pass over its source) and mix_order (0 to 1) after them; columns of those
    names are replaced. Sorted by mix_order, every stretch of the result has the
    sources in their proportions. A source's tokens meet its part of the budget to within about a
    document for each 64th of the source.

    Rows without a source are a source of their own. Texts without a word
    (null and empty ones too) are never drawn. Repeated rows are drawn together. An empty table gives an empty result.
    """
    store = parquet_store(docs.sparkSession, "mixed-sources")
    kept = [c for c in docs.columns if c not in ("mix_pass", "mix_order")]
    block = F.pmod(F.xxhash64(docs["doc_id"], F.lit(seed)), F.lit(BLOCKS))
    blocks = store(docs.select(F.col("source").alias("of"), block.alias("block"), F.expr(TOKENS).alias("tokens"))
                   .where("tokens > 0").groupBy("of", "block").agg(F.sum("tokens").alias("tokens")))
    every = blocks.agg(F.sum("tokens")).first()[0] or 1
    budget = budget or every
    totals = store(blocks.groupBy("of").agg(F.sum("tokens").alias("tokens"))
                   .withColumn("share", F.col("tokens") / every).coalesce(1))
    if totals.isEmpty():
        return docs.limit(0).select(*kept, F.lit(0).alias("mix_pass"), F.lit(0.0).alias("mix_order"))
    exponent = find_exponent(totals, budget, entropy, repeats)
    norm = _measures(totals, exponent, budget)[0]

    parts = totals.select(F.col("of").alias("part_of"), F.col("tokens").alias("source_tokens"),
                          (F.pow("share", F.lit(exponent)) / norm * budget).alias("part"))
    in_order = Window.partitionBy("of", "mix_pass").orderBy(F.xxhash64("of", "block", "mix_pass", F.lit(seed)), "block")
    before = F.col("mix_pass") * F.col("source_tokens") + F.sum("tokens").over(in_order) - F.col("tokens")
    plan = store(
        blocks.join(parts, F.col("of").eqNullSafe(F.col("part_of")))
        .withColumn("mix_pass", F.explode(F.expr("sequence(0, cast(floor(part / source_tokens) as int))")))
        .withColumn("before", before).where("before < part")
        .select("of", "block", "mix_pass", (F.col("before") / F.col("part")).alias("begins"),
                (F.col("tokens") / F.col("part")).alias("length")))
    if plan.count() <= SMALL_PLAN:
        plan = F.broadcast(plan)

    # A document's place in its block; the last block of a source is drawn up to the budget.
    place = F.pmod(F.xxhash64(docs["doc_id"], plan["mix_pass"], F.lit(seed + 1)), F.lit(1 << 20)) / (1 << 20)
    order = plan["begins"] + place * plan["length"]
    return (docs.join(plan, docs["source"].eqNullSafe(plan["of"]) & (block == plan["block"]))
            .where((order < 1) & docs["text"].rlike(r"[^ \t\n\x0B\f\r]"))
            .select(*(docs[c] for c in kept), plan["mix_pass"].alias("mix_pass"), order.alias("mix_order")))
