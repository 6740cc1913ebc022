"""Mix sources to target weights by Poisson replication.

A document of a source with mean repetition rate r appears k times, where k is drawn from the
Poisson distribution with mean r by inverting it at a number in [0, 1) hashed from the seed and the
document. The draw depends on nothing else, so a recomputed task gives the same copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Means above this are split into equal parts that are drawn apart and summed, which is exact.
PART_MEAN = 64.0
#: Up to this many sources, their rates are sent to every task; beyond, they are joined by a shuffle.
BROADCAST_SOURCES = 10_000


def uniform(*columns: Column) -> Column:
    """A number in [0, 1) from a hash of the columns."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))


def repetition_rates(docs: DataFrame, weights: dict[str | None, float] | None = None, power: float = 0.5,
                     total: float = 1.0) -> DataFrame:
    """Per source: `source`, `documents`, `rate` (mean copies of each of its documents).

    `weights` gives the target share of each source (scaled to sum 1; a source without one gets 0).
    Without it, a source's share is proportional to its document count to the power `power`, which
    lifts small sources. The mixture has `total` times the input's documents in expectation.
    """
    sizes = docs.groupBy(docs["source"].alias("source")).agg(F.count("*").alias("documents"))
    if weights is None:
        weight = F.pow(F.col("documents").cast("double"), F.lit(power))
    else:
        weight = F.lit(0.0)
        for source, share in weights.items():
            weight = F.when(F.col("source").eqNullSafe(F.lit(source)), F.lit(float(share))).otherwise(weight)
    sizes = sizes.withColumn("weight", weight)
    sums = sizes.agg(F.count("*").alias("n"), F.sum("weight").alias("weight"), F.sum("documents").alias("all")).first()
    rate = F.col("weight") / F.lit(sums["weight"] or 1.0) * F.lit(total * (sums["all"] or 0)) / F.col("documents")
    rates = sizes.select("source", "documents", rate.alias("rate"))
    return F.broadcast(rates) if sums["n"] <= BROADCAST_SOURCES else rates


def _poisson_steps(mean: Column) -> Column:
    """P(k <= 0), P(k <= 1), ... of a Poisson distribution, far enough that the rest is below 1e-16."""
    last = F.ceil(mean + 12 * F.sqrt(mean) + 24).cast("int")
    first = F.array(F.struct(F.exp(-mean).alias("p"), F.exp(-mean).alias("sum")))
    steps = F.aggregate(
        F.sequence(F.lit(1), last), first,
        lambda done, k: F.concat(done, F.array(F.struct(
            (F.element_at(done, -1)["p"] * mean / k).alias("p"),
            (F.element_at(done, -1)["sum"] + F.element_at(done, -1)["p"] * mean / k).alias("sum")))))
    return F.transform(steps, lambda s: s["sum"])


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, power: float = 0.5,
                total: float = 1.0, seed: int = 42) -> DataFrame:
    """`docs` with each row repeated at its source's rate, in a random order over the whole table.

    All columns stay as they are; rows of a null source form a source of their own. Repeated rows
    of a document get the same count. Rows without an id are drawn for by their text. Null, empty and very
    long texts are repeated like any other. An empty table gives no rows.
    """
    part = F.greatest(F.lit(1), F.ceil(F.col("rate") / PART_MEAN)).cast("int")
    rates = (repetition_rates(docs, weights, power, total)
             .select(F.col("source").alias("of"), part.alias("parts"), (F.col("rate") / part).alias("mean"))
             .select("of", "parts", _poisson_steps(F.col("mean")).alias("steps")))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs["source"].alias("from"),
                       docs["doc_id"].alias("id"), F.when(docs["doc_id"].isNull(), F.xxhash64(docs["text"])).alias("unnamed"))
    draw = F.aggregate(
        F.sequence(F.lit(1), F.col("parts")), F.lit(0),
        lambda n, i: n + F.size(F.filter("steps", lambda s: s <= uniform(F.lit(seed), F.col("id"), F.col("unnamed"), i))))
    copies = (rows.join(rates, F.col("from").eqNullSafe(F.col("of")))
              .select("row", "id", "unnamed", F.posexplode(F.array_repeat(F.lit(True), draw)).alias("copy", "_")))
    place = F.xxhash64(F.lit(seed + 1), F.col("id"), F.col("unnamed"), F.col("copy"))
    return (copies.withColumn("place", place).repartition("place").sortWithinPartitions("place").select("row.*"))
