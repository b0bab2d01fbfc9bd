"""Mixing sources to target weights.

A mix gives every source a target, its share of the words by weight.  The
target over the words that the source has is its repetition rate: each document
is taken floor(rate) times, and once more if a coin with the remaining fraction
as its probability says so.  Coins are hashes of the document and a seed, so a
rerun takes the same documents.

Texts are read once, to count their words.  All else works on one small row per
document or per source; sources are ranked and their targets settled by
aggregates, however many there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postwash.session import written
from postwash.sources.tables import read_table

#: Seeds tried for each source; the one whose coins come nearest to its target is used.
SEEDS = 16


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def ranked(sources: DataFrame) -> DataFrame:
    """``sources`` with ``rank``: 0, 1, ... by code point of ``source``, null last.

    Sorted in partitions; a partition's ranks start where the one before ends.
    """
    order = written(sources.orderBy(F.col("source").asc_nulls_last())
                    .withColumn("place", F.monotonically_increasing_id()), "sources")
    part = F.shiftright("place", 33)
    sizes = order.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    starts = sizes.select("part", before.alias("start"))
    return (order.withColumn("part", part).join(starts, "part")
            .withColumn("rank", F.col("start") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)))
            .drop("part", "start", "place"))


def targets(sources: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """``sources`` (source, source_size) with ``target``.

    The targets share the sum of all sizes by ``weights``, dealt to the sources
    in order and repeating.  A target stops at ``most`` times the source's size
    and the rest is shared again, until none is above.
    """
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))),
                          (F.col("rank") % len(weights) + 1).cast("int"))
    sources = written(ranked(sources).withColumn("weight", weight), "weights")
    full, level = F.col("source_size") * F.lit(float(most)), None
    while True:
        stopped = F.lit(False) if level is None else full <= F.col("weight") * level
        total, taken, open_weight = sources.agg(
            F.sum("source_size"), F.sum(F.when(stopped, full).otherwise(0.0)),
            F.sum(F.when(stopped, 0.0).otherwise(F.col("weight")))).first()
        after = (total - taken) / open_weight if open_weight else level
        if after is None or level is not None and after <= level:
            break
        level = after
    return sources.select("source", "source_size",
                          F.least(full, F.col("weight") * F.lit(level or 0.0)).alias("target"))


def _coin(size: Column, seed: Column) -> Column:
    """A number in [0, 1) for each document and seed."""
    bits = F.xxhash64(F.col("doc_id").cast("string"), size, seed)
    return F.shiftrightunsigned(bits, 11) / F.lit(float(1 << 53))


def _copies(size: Column, share: Column) -> Column:
    """How often a document of ``size`` words is taken from a source with this share of the mix."""
    return F.floor(share["rate"]) + (_coin(size, share["seed"]) < share["extra"]).cast("long")


def _shares(sizes: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """(_source, _share): the size, target, rate and seed of each source.

    ``sizes`` has doc_id, source and size of each document.
    """
    shares = targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    shares = shares.withColumn("rate", rate).withColumn("extra", F.col("rate") - F.floor("rate"))
    won = [F.sum(F.when(_coin(F.col("size"), F.lit(seed)) < F.col("extra"), F.col("size")).otherwise(0))
           .alias(f"won{seed}") for seed in range(SEEDS)]
    off = [F.struct(F.abs(F.col(f"won{seed}") - F.col("extra") * F.col("source_size")).alias("off"),
                    F.lit(seed).alias("seed")) for seed in range(SEEDS)]
    same = sizes["source"].eqNullSafe(shares["source"])
    share = ("source_size", "target", "rate", "extra")
    return (sizes.join(shares, same).drop(shares["source"]).groupBy("source", *share).agg(*won)
            .select(F.col("source").alias("_source"),
                    F.struct(*share, F.array_min(F.array(*off))["seed"].alias("seed")).alias("_share")))


def _sizes(docs: DataFrame) -> DataFrame:
    return written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")


def mix_plan(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3) -> DataFrame:
    """How often a mix takes each document.

    ``docs`` has doc_id, text and source; other columns are ignored.  Returns a
    row for each input row: doc_id, source, size (words), source_size, target
    (both its source's), copies and taken (size times copies).

    Null and empty texts have size 0 and count for nothing; a source of such
    texts alone has target 0 and its documents are not taken.  Rows with a null
    source form one source, ranked last.  Rows that repeat a doc_id and a size
    share their coin.
    """
    sizes = _sizes(docs)
    shares = _shares(sizes, weights, most)
    return (sizes.join(shares, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("copies", _copies(F.col("size"), F.col("_share")))
            .select("doc_id", "source", "size", "_share.source_size", "_share.target", "copies",
                    (F.col("size") * F.col("copies")).alias("taken")))


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as ``mix_plan`` takes it.

    All columns are kept; ``copy`` (from 1) tells the copies of a row apart and
    replaces a column of that name.  Texts only meet the small table of sources.
    """
    shares = _shares(_sizes(docs), weights, most)
    copies = _copies(word_count(F.col("text")), F.col("_share"))
    return (docs.join(shares, docs["source"].eqNullSafe(shares["_source"]))
            .withColumn("copy", copies.cast("int")).where(F.col("copy") > 0)
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copy"))))
            .drop("_source", "_share"))


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How often a mix with weights 5, 2, 1 takes each row of ``documents``."""
    return mix_plan(read_table(spark, tables, "documents"))
