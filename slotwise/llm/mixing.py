"""Mix sources to target weights, measured in words.

Each source gets a share of the mix by weight, up to a maximum number of
epochs over its documents. What a capped source cannot take is shared out
again by weight until no source is above its cap (water-filling). The sample
then repeats every document of a source a whole number of times, and adds one
more copy of a seeded share of them for the fraction that is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotwise.llm.tables import read_table, saved

BUCKETS = 1024
LONG_PART = 50  # a text above this part of what its source still needs counts as long


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to ``(source_size, weight)`` rows, one per source.

    A source is capped when its cap per weight lies under the common level.
    In order of cap per weight the capped sources come first, so running sums
    find the level without iterating. The rows are sources, not documents.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    every = Window.partitionBy()
    order = Window.orderBy("_ratio", "_rank")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(0, Window.unboundedFollowing)
    level = (F.lit(float(budget)) * F.sum("source_size").over(every) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / F.sum(
        "weight"
    ).over(rest)
    return (
        sources.withColumn("_cap", cap)
        .withColumn("_ratio", F.col("_cap") / F.col("weight"))
        .withColumn("_level", level)
        # The first source whose cap is above the level sets it for all that follow.
        .withColumn("_level", F.min(F.when(F.col("_ratio") > F.col("_level"), F.struct("_ratio", "_rank", "_level"))).over(every)["_level"])
        .withColumn("target", F.least("_cap", F.coalesce(F.col("_level") * F.col("weight"), F.col("_cap"))))
        .drop("_cap", "_ratio", "_level")
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (3.0, 1.0, 2.0),
    budget: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How often the mix takes each document.

    Sources in code-point order, null last, get ``weights`` in turn. The mix
    holds ``budget`` times all words. Returns ``doc_id, size, source_size,
    target, taken, copies``; ``taken`` is size times copies.

    The extra copies go to the documents of a source in a seeded order while
    they bring the source nearer to its target. Long texts are drawn first, each
    with the chance that its source's fraction gives, and short ones fill the
    rest, so the source is off by about half a short document. The order is
    cut into buckets by hash, and only the bucket where the target is reached is
    sorted, so a source with most of the rows is spread over many tasks. Reruns agree: the order depends on the seed, the id and the text
    alone. Null and empty texts have size 0. A null source is a source. An
    empty table gives an empty result.
    """
    rows = saved(
        docs.select(
            F.col(id_col).alias("_id"),
            F.col(source_col).alias("_source"),
            word_count(F.col(text_col)).alias("_size"),
            F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias("_order"),
        ),
        "mix-sizes",
    )
    ranked = (
        rows.groupBy("_source")
        .agg(F.sum("_size").alias("source_size"))
        .withColumn("_rank", F.row_number().over(Window.orderBy(F.col("_source").asc_nulls_last())) - 1)
        .withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), F.col("_rank") % len(weights)))
    )
    targets = (
        water_fill(ranked, budget, max_epochs)
        .withColumn("_whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("_extra", F.col("target") - F.col("_whole") * F.col("source_size"))
        .select(F.col("_source").alias("_s"), "source_size", "target", "_whole", "_extra")
    )
    share = F.pmod("_order", F.lit(1 << 20)) / F.lit(float(1 << 20))
    spread = F.pmod(F.shiftright("_order", 20), F.lit(BUCKETS))
    long_text = (F.col("_extra") > 0) & (F.col("_size") * LONG_PART > F.col("_extra"))
    bucket = (
        F.when(long_text & (share * F.col("source_size") < F.col("_extra")), spread - BUCKETS)
        .when(long_text, spread + BUCKETS)
        .otherwise(spread)
    )
    rows = rows.join(targets, F.col("_source").eqNullSafe(F.col("_s"))).withColumn("_bucket", bucket.cast("int"))

    earlier = Window.partitionBy("_s").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (
        rows.groupBy("_s", "_bucket")
        .agg(F.sum("_size").alias("_bucket_size"))
        .withColumn("_before", F.coalesce(F.sum("_bucket_size").over(earlier), F.lit(0)))
        .select(F.col("_s").alias("_t"), F.col("_bucket").alias("_b"), "_bucket_size", "_before")
    )
    placed = rows.join(buckets, F.col("_s").eqNullSafe(F.col("_t")) & (F.col("_bucket") == F.col("_b")))
    over = F.col("_before") + F.col("_bucket_size") > F.col("_extra")
    cut = over & (F.col("_before") <= F.col("_extra")) & (F.col("_extra") > 0)
    within = Window.partitionBy("_s", "_bucket").orderBy("_order", "_id").rowsBetween(Window.unboundedPreceding, -1)
    settled = placed.where(~cut).withColumn("_take", ~over & (F.col("_extra") > 0))
    at_cut = placed.where(cut).withColumn(
        "_take",
        F.col("_before") + F.coalesce(F.sum("_size").over(within), F.lit(0)) + F.col("_size") / 2 <= F.col("_extra"),
    )
    copies = F.col("_whole") + F.col("_take").cast("long")
    return settled.unionByName(at_cut).select(
        F.col("_id").alias("doc_id"),
        F.col("_size").alias("size"),
        "source_size",
        "target",
        (F.col("_size") * copies).alias("taken"),
        copies.alias("copies"),
    )


def repeat_documents(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as the mix takes it."""
    copies = (
        mix_sources(docs, id_col=id_col, **options)
        .where("copies > 0")
        .groupBy(F.col("doc_id").alias("_mixed"))
        .agg(F.max("copies").cast("int").alias("_copies"))
    )
    return (
        docs.join(copies, docs[id_col].eqNullSafe(copies["_mixed"]))
        .select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .select("row.*")
    )


def document_mix(spark: SparkSession, path: str) -> DataFrame:
    """The mix of all documents at one and a half times their words, at most two epochs a source."""
    return mix_sources(read_table(spark, path, "documents"))
