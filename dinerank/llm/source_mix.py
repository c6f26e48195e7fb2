"""Mixing the sources of a corpus to target weights.

Each source gets a budget of words. Complete passes over a source come first;
what is left of the budget goes to documents drawn without replacement by
exponential keys scaled by their quality, in key order until their words fill
it. Keys come from hashed ids, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dinerank.plans.writes import run_folder, write_table

WORD = r"[^\x20\x09-\x0D]+"
# Documents whose keys are sorted and summed together.
BUCKET_DOCUMENTS = 20_000


def text_quality(text: str) -> Column:
    """A weight from 0.5 to 1 that falls with the share of symbols and digits in the text."""
    odd = F.regexp_count(F.col(text), F.lit(r"[#*$%&|<>{}\[\]0-9]"))
    return F.coalesce(1 - F.least(5 * odd / F.greatest(F.length(text), F.lit(1)), F.lit(0.5)), F.lit(0.5))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], total_share: float, max_epochs: float) -> DataFrame:
    """(source, n_docs, source_size, quality, target): the words that the mix takes of each source.

    Weights go to the sources by code point, null last, and repeat. No target is
    above ``max_epochs`` times its source; the excess is shared out again by
    weight. As in filling a vessel with uneven lids, the sources whose limit lies
    lowest for their weight are full first, so one pass in that order finds all
    full sources. There is one row per source.
    """
    everything = Window.partitionBy()
    by_limit = everything.orderBy(F.col("limit") / F.col("weight"), "source")
    earlier, onwards = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = sizes.groupBy("source").agg(F.count("*").alias("n_docs"), F.sum("size").alias("source_size"),
                                          F.avg("quality").alias("mean_quality"))
    sources = (
        sources.withColumn("weight", F.get(F.array(*map(F.lit, weights)), F.pmod(place, F.lit(len(weights)))).cast("double"))
        .withColumn("limit", F.col("source_size") * float(max_epochs))
        .withColumn("total", F.sum("source_size").over(everything) * float(total_share))
        .withColumn("level", (F.col("total") - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0)))
                    / F.sum("weight").over(onwards))
        .withColumn("full", F.col("limit") <= F.col("level") * F.col("weight"))
    )
    left = F.col("total") - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0)).over(everything)
    open_weight = F.sum(F.when(F.col("full"), 0).otherwise(F.col("weight"))).over(everything)
    shared = F.try_divide(left, open_weight) * F.col("weight")
    return sources.withColumn("target", F.when(F.col("full"), F.col("limit")).otherwise(shared)).select(
        "source", "n_docs", "source_size", "mean_quality", "target")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), total_share: float = 1.5,
                max_epochs: float = 2, quality: Column | None = None, seed: int = 11, id_column: str = "doc_id",
                text_column: str = "text", source_column: str = "source") -> DataFrame:
    """How often the mix takes every document.

    Returns (doc_id, source, size, source_size, target, copies, taken), one row
    per row of ``docs``. size counts the words of the whole text, taken is size
    times copies. The last document of a draw is taken if more than half of it
    fits, so a source misses its target by at most half a document. Null and
    blank texts have size 0; null is a source of its own. ``quality`` must be a
    positive weight. An empty table gives no rows.

    The keys of a source are cut into ranges of about equal numbers of
    documents. Range totals give every range its start, so that a source of any
    size is summed in many tasks.
    """
    spark = docs.sparkSession
    sizes = docs.select(
        F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_column), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        (text_quality(text_column) if quality is None else quality).cast("double").alias("quality"),
    )
    sizes = write_table(sizes, f"{run_folder(spark, 'source_mix')}/sizes")
    targets = write_table(source_targets(sizes, weights, total_share, max_epochs),
                          f"{run_folder(spark, 'source_mix')}/targets")
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + 0.5) / F.lit(2.0**53)
    fraction = 1 - F.exp(-F.col("key") * F.col("mean_quality"))
    keyed = (
        sizes.alias("s").join(targets.alias("t"), F.expr("s.source <=> t.source"))
        .select("s.*", "t.n_docs", "t.source_size", "t.mean_quality", "t.target",
                (-F.log(uniform) / F.col("quality")).alias("key"))
        .withColumn("range", F.floor(fraction * F.ceil(F.col("n_docs") / BUCKET_DOCUMENTS)))
        .withColumn("epochs", F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))))
    )
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = keyed.groupBy("source", "range").agg(F.sum("size").alias("words")).select(
        "source", "range", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("source", "range").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    summed = keyed.withColumn("sum", F.sum("size").over(inside)).alias("k").join(
        ranges.alias("r"), F.expr("k.source <=> r.source AND k.range = r.range")).select("k.*", "r.start")
    fits = F.col("start") + F.col("sum") - F.col("size") / 2 < F.col("target") - F.col("epochs") * F.col("source_size")
    copies = (F.col("epochs") + fits.cast("int")).cast("int")
    return summed.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"),
                         (F.col("size") * copies).alias("taken"))


def mixed_documents(docs: DataFrame, mix: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them; its columns stay."""
    copies = mix.where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    repeated = docs.alias("d").join(copies.alias("c"), F.col(f"d.{id_column}") == F.col("c.doc_id"))
    return repeated.where(F.col("c.copies") > 0).withColumn(
        "__copy", F.explode(F.sequence(F.lit(1), F.col("c.copies")))).select("d.*")
