"""Mix sources to target weights by repeating or thinning their documents.

Every source gets a share of the corpus' words by its weight, at most
``most`` times what it has; what is above that is shared out again by
weight.  A document is then taken ``floor(rate)`` times plus once more with
the remaining fraction as probability, decided by a seeded hash, so reruns
agree and no state is kept.  Of a few seeds, each source uses the one whose
draws come nearest its target; in a source of a few dozen documents one long
text more or less would otherwise miss it widely.

Only sums per source are shuffled: a source holding a third of all rows is
added up within the tasks first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthcast.llm.common import WORDS, stored

WEIGHTS = (5.0, 2.0, 1.0)


def word_count(text: Column) -> Column:
    """Number of blank-separated words; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = 3.0) -> DataFrame:
    """Target size of each source, from one row (``source``, ``source_size``) per source.

    Sources in code-point order, null last, take the weights in turn.  With
    sources ordered by how soon they reach their limit, the common level is
    the largest of "what is left / weight left" over all positions.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    weighted = (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn))
                .withColumn("limit", F.lit(float(most)) * F.col("source_size")))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    return (weighted.withColumn("level", level)
            .withColumn("target", F.least("limit", F.max("level").over(everything) * F.col("weight")))
            .select("source", "source_size", "target"))


def _draw(seed: Column, row: Column) -> Column:
    """A number in [0, 1) that depends on nothing but the seed and the row's hash."""
    return F.pmod(F.xxhash64(seed.cast("long"), row), F.lit(1 << 52)) / F.lit(float(1 << 52))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = 3.0,
                seed: int = 17, seeds: int = 32) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` (its source's) and ``copies`` to each document.

    Null and empty texts have size 0; a source without words has target 0
    and its documents are taken once, as they cost nothing.  Repeated rows
    are decided alike.  Input columns with these four names are replaced.
    ``seeds`` is how many seeds from ``seed`` on each source chooses from.
    """
    row = F.xxhash64("doc_id", "text")
    rows = stored(docs.select(F.col("source").alias("row_source"), row.alias("row"),
                              word_count(F.col("text")).alias("size")), "document-sizes")
    sizes = rows.groupBy(F.col("row_source").alias("source")).agg(F.sum("size").alias("source_size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    # Stored, so that Spark knows its size and can spare the texts a shuffle.
    targets = stored(source_targets(sizes, weights, most).select(
        F.col("source").alias("_mix_source"), "source_size", "target", F.floor(rate).alias("_whole"),
        (rate - F.floor(rate)).alias("_part")), "source-targets")
    same_source = F.col("row_source").eqNullSafe(F.col("_mix_source"))
    choices = range(seed, seed + seeds)
    taken = [F.sum(F.when(_draw(F.lit(k), F.col("row")) < F.col("_part"), F.col("size")).otherwise(0)).alias(f"taken_{k}")
             for k in choices]
    wanted = F.col("_part") * F.col("source_size")
    best = F.array_min(F.array(*[F.struct(F.abs(F.col(f"taken_{k}") - wanted).alias("off"), F.lit(k).alias("seed"))
                                 for k in choices]))
    keys = ["_mix_source", "source_size", "target", "_whole", "_part"]
    chosen = stored(rows.join(targets, same_source).groupBy(*keys).agg(*taken)
                    .select(*keys, best["seed"].alias("_seed")), "source-seeds")
    once_more = (_draw(F.col("_seed"), row) < F.col("_part")).cast("long")
    return (docs.drop("size", "source_size", "target", "copies")
            .join(chosen, F.col("source").eqNullSafe(F.col("_mix_source")))
            .withColumn("size", word_count(F.col("text")))
            .withColumn("copies", F.col("_whole") + once_more)
            .drop("_mix_source", "_whole", "_part", "_seed"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document repeated as often as it is taken, in its own columns."""
    mixed = mix_sources(docs, **options).where("copies > 0")
    return (mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
            .select(*docs.columns))
