"""Mixing sources to target weights by Poisson replication.

A source's rate is the number of times each of its documents should appear on average. Every document draws its own
count from the Poisson distribution with that mean, by inverting the distribution at a hash of the document, so a
rerun gives the same mixture and no source is ever gathered. The copies are then dealt out in random order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairlake.llm.common import materialize

#: Sources up to which the table of rates is sent to every executor.
BROADCAST_SOURCES = 2_000
#: Parts into which each source is dealt for the join with a longer table of rates.
SALTS = 64
#: Rates above this are drawn in equal parts, as their sum has the same distribution.
DRAWN_RATE = 500


def _uniform(hashed: Column) -> Column:
    """A number between 0 and 1 from a 64-bit hash."""
    return (F.shiftrightunsigned(hashed, 11).cast("double") + 0.5) / float(1 << 53)


def _distribution(rate: Column) -> Column:
    """P(count <= k) for k = 0, 1, ... until it is 1 in double precision."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 24).cast("int")
    start = F.struct(F.exp(-rate).alias("p"), F.exp(-rate).alias("sum"), F.array(F.exp(-rate)).alias("all"))

    def step(a: Column, k: Column) -> Column:
        p = a["p"] * rate / k
        return F.struct(p.alias("p"), (a["sum"] + p).alias("sum"), F.concat(a["all"], F.array(a["sum"] + p)).alias("all"))

    return F.aggregate(F.sequence(F.lit(1), last), start, step, lambda a: a["all"])


def tempered_weights(docs: DataFrame, exponent: float = 0.5) -> DataFrame:
    """``source, weight``: each source's characters to the power ``exponent``, which lifts small sources."""
    return docs.groupBy("source").agg(F.pow(F.sum(F.coalesce(F.length("text"), F.lit(0))).cast("double"), F.lit(exponent)).alias("weight"))


def mix(docs: DataFrame, weights: DataFrame, seed: int = 42, broadcast_sources: int = BROADCAST_SOURCES) -> DataFrame:
    """The rows of ``docs``, each repeated by its own draw, so that sources make up their weights' shares of the text.

    ``weights`` has one row per ``source`` with a ``weight`` of 0 or more; the mixture is about as long as ``docs`` in
    characters. A source without a weight, or whose weight is null, is left out; a null source is a source like any
    other; a weighted source without text takes no part. Repeated rows draw the same count. Rows come in random order.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0))).alias("chars"))
    named = weights.select(F.col("source").alias("_source"), "weight")
    held = materialize(sizes.join(named, F.col("source").eqNullSafe(F.col("_source"))).where("weight > 0 AND chars > 0")
                       .select("_source", "weight", "chars"))
    chars, weight, count = held.agg(F.sum("chars"), F.sum("weight"), F.count("*")).first()
    rate = F.col("weight") / F.lit(weight or 1.0) * F.lit(chars or 0) / F.col("chars")
    parts = F.greatest(F.lit(1), F.ceil(rate / DRAWN_RATE)).cast("int")
    rates = held.select("_source", parts.alias("_parts"), _distribution(rate / parts).alias("_below"))
    # hashed before the join, so that a text is hashed once and not for each step of the distribution
    drawn = docs.select(F.col("source").alias("_of"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("_hash"), F.struct("*").alias("_doc"))
    same = F.col("_of").eqNullSafe(F.col("_source"))
    if count <= broadcast_sources:
        dealt = drawn.join(F.broadcast(rates), same)
    else:
        salted = drawn.withColumn("_salt", F.pmod("_hash", F.lit(SALTS)).cast("int"))
        dealt = salted.join(rates.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))),
                            same & (F.col("_salt") == F.col("_part")))

    def count_at(hashed: Column) -> Column:
        return F.size(F.filter("_below", lambda below: below < _uniform(hashed)))

    more = F.aggregate(F.sequence(F.lit(2), "_parts"), F.lit(0), lambda total, part: total + count_at(F.xxhash64("_hash", part)))
    chosen = dealt.select("_doc", (count_at(F.col("_hash")) + F.when(F.col("_parts") > 1, more).otherwise(0)).alias("_copies")).where("_copies > 0")
    if count > broadcast_sources:  # rows that a shuffle deals out again must keep their numbers
        chosen = materialize(chosen)
    order = F.xxhash64(F.lit(seed + 1), "_row", "_copy")
    return (chosen.withColumn("_row", F.monotonically_increasing_id())
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .select("_doc", order.alias("_order")).repartition("_order").sortWithinPartitions("_order").select("_doc.*"))
