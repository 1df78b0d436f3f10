"""Mix the sources of a corpus to target weights with a low-discrepancy schedule.

Each source is a shuffled stream of words, cut into blocks of equal size and
repeated if its target asks for it.  Slots of the mix take blocks: slot ``n``
belongs to the source in whose share of [0, 1) the golden-ratio point
``frac(n * 0.618...)`` lies, so every stretch of the mix holds the sources in
about their target proportions.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GOLDEN = 0.6180339887498949
BLOCK_WORDS = 4096
#: Streams are ordered in this many parts, and slots are ranked in runs of this
#: length, so that no window spans a whole source.
PARTS = 1024
RUN = 4096


class Mix(NamedTuple):
    """The parts of a mix: source targets, slots, and where documents lie in them."""

    sources: DataFrame
    slots: DataFrame
    pieces: DataFrame


def word_count(column: str = "text"):
    """Number of words separated by ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(column, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most_repeats: float) -> DataFrame:
    """Words that the mix takes from each source.

    ``sizes`` has ``source`` and ``source_size``.  Sources in order of their code
    points, NULL last, get the weights in turn and divide ``share`` times all
    words by them.  No target exceeds ``most_repeats`` times its source; what is
    beyond goes to the other sources by weight.
    """
    order = Window.orderBy(F.asc_nulls_last("source"))
    number = F.row_number().over(order) - 1
    own = sizes.select("*", number.alias("source_no"))
    own = own.select("*", F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("source_no") % len(weights) + 1).cast("int")).alias("weight"))
    own = own.select("*", (F.col("source_size") * most_repeats).alias("most"))
    # Sources fill up in the order of most / weight; from the first that does not,
    # all get the same number of words per weight.
    filling = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total = F.sum("source_size").over(everything) * share
    level = own.select("*", ((total - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(after)).alias("level"))
    fits = F.when(F.col("level") <= F.col("most") / F.col("weight"), F.struct(F.col("most") / F.col("weight"), "source_no", "level"))
    common = F.min(fits).over(everything)["level"]
    return level.select(
        "source", "source_no", "source_size", F.coalesce(F.least("most", common * F.col("weight")), F.col("most")).alias("target")
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most_repeats: int = 2,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``docs`` (``doc_id``, ``source``, ``text``).

    ``sources`` has a row for each source with its size and target.  ``slots``
    has the slots of the mix: ``slot``, ``source_no``, ``block`` (the block of
    the source's repeated stream) and ``words`` taken from it.  ``pieces`` has
    the parts of documents in the slots: ``doc_id``, ``source_no``, ``slot``, ``words`` and
    ``opens``, true for the piece with the first word of a repetition.  Documents
    without words have no pieces.  Rows that repeat an id within a source count as one
    document with all their words.  The same input gives the same mix.
    """
    sized = docs.select("doc_id", "source", word_count().alias("size")).groupBy("doc_id", "source").agg(F.sum("size").alias("size"))
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most_repeats)
    sources = sources.withColumn("wanted", F.round("target").cast("long"))

    slots = _slots(sources, block_words)

    order = F.xxhash64("doc_id", F.lit(seed))
    named = sources.select(F.col("source").alias("name"), "source_no", "source_size", "wanted")
    placed = sized.filter("size > 0").join(named, F.col("source").eqNullSafe(F.col("name")))
    placed = placed.select("doc_id", "source_no", "source_size", "wanted", "size", order.alias("order"))
    placed = placed.withColumn("part", F.pmod("order", F.lit(PARTS)))
    parts = placed.groupBy("source_no", "part").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("source_no", "part", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("part_start"))
    inside = Window.partitionBy("source_no", "part").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("own_start", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(parts, ["source_no", "part"])
    # The stream starts again after source_size words, up to the words wanted.
    repeats = placed.select(
        "doc_id", "source_no", "wanted", "size", "source_size",
        (F.col("part_start") + F.col("own_start")).alias("start"),
        F.explode(F.sequence(F.lit(0), F.lit(most_repeats - 1))).alias("repeat"),
    )
    repeats = repeats.withColumn("start", F.col("start") + F.col("repeat") * F.col("source_size")).filter("start < wanted")
    repeats = repeats.withColumn("end", F.least(F.col("start") + F.col("size"), "wanted"))
    first, last = (F.floor(F.col(c) / block_words) for c in ("start", "last_word"))
    cut = repeats.withColumn("last_word", F.col("end") - 1).select("*", F.explode(F.sequence(first, last)).alias("block"))
    begin = F.greatest("start", F.col("block") * block_words)
    cut = cut.select(
        "doc_id", "source_no", "block", (begin == F.col("start")).alias("opens"),
        (F.least("end", (F.col("block") + 1) * block_words) - begin).alias("words"),
    )
    pieces = cut.join(slots.select("source_no", "block", "slot"), ["source_no", "block"]).select("doc_id", "source_no", "slot", "words", "opens")
    return Mix(sources, slots, pieces)


def _slots(sources: DataFrame, block_words: int) -> DataFrame:
    """Deal the blocks of all sources to the slots of the mix."""
    spark = sources.sparkSession
    blocks = F.ceil(F.col("wanted") / block_words)
    shares = sources.select("source_no", "wanted", blocks.alias("blocks")).filter("blocks > 0")
    total = shares.agg(F.sum("blocks")).first()[0] or 0
    running = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    low = F.coalesce(F.sum("blocks").over(running), F.lit(0)) / F.lit(max(total, 1))
    shares = shares.select("*", low.alias("low")).withColumn("high", F.col("low") + F.col("blocks") / F.lit(max(total, 1)))
    # Slots find their source by the cell of [0, 1) that they lie in.
    cells = F.explode(F.sequence(F.floor(F.col("low") * PARTS), F.floor(F.col("high") * PARTS)))
    ranges = shares.select("source_no", "blocks", "low", "high", cells.alias("cell"))
    golden = spark.range(total).select(F.col("id").alias("slot"), ((F.col("id") * GOLDEN) % 1.0).alias("point"))
    golden = golden.withColumn("cell", F.floor(F.col("point") * PARTS))
    dealt = golden.join(ranges, "cell").filter("point >= low and point < high")
    dealt = dealt.select("slot", "source_no", "blocks", F.floor(F.col("slot") / RUN).alias("run"))
    # A slot's block is its rank among the slots of its source.
    counts = dealt.groupBy("source_no", "run").agg(F.count("*").alias("slots"))
    earlier = Window.partitionBy("source_no").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("source_no", "run", F.coalesce(F.sum("slots").over(earlier), F.lit(0)).alias("offset"))
    rank = F.row_number().over(Window.partitionBy("source_no", "run").orderBy("slot")) - 1
    ranked = dealt.withColumn("rank", rank).join(offsets, ["source_no", "run"])
    ranked = ranked.select("slot", "source_no", (F.col("rank") + F.col("offset")).alias("block"), "blocks")
    # The points miss a share by a few slots: surplus slots fall away, missing ones follow at the end.
    had = counts.groupBy("source_no").agg(F.sum("slots").alias("had"))
    missing = shares.join(had, "source_no", "left").withColumn("had", F.coalesce("had", F.lit(0))).filter("had < blocks")
    missing = missing.select("source_no", "blocks", F.explode(F.sequence("had", F.col("blocks") - 1)).alias("block"))
    missing = missing.select((F.lit(total) + F.col("block")).alias("slot"), "source_no", "block", "blocks")
    slots = ranked.filter("block < blocks").unionByName(missing)
    words = F.least(F.lit(block_words), F.col("wanted") - F.col("block") * block_words)
    return slots.join(shares.select("source_no", "wanted"), "source_no").select("slot", "source_no", "block", words.alias("words"))


def mixed_words(docs: DataFrame, **options) -> DataFrame:
    """How many words of each document the mix takes, repetitions counted.

    Returns a row for each document: ``doc_id``, ``size``, ``source_size``,
    ``target`` (of its source) and ``taken``.  ``options`` are those of
    mix_sources.
    """
    mix = mix_sources(docs, **options)
    taken = mix.pieces.groupBy("doc_id", "source_no").agg(F.sum("words").alias("taken"))
    sized = docs.select("doc_id", "source", word_count().alias("size")).groupBy("doc_id", "source").agg(F.sum("size").alias("size"))
    sources = mix.sources.select(F.col("source").alias("name"), "source_no", "source_size", "target")
    rows = sized.join(sources, F.col("source").eqNullSafe(F.col("name"))).join(taken, ["doc_id", "source_no"], "left")
    return rows.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents in the order of the mix, each as often as the mix begins it.

    Keeps all columns of ``docs``.  ``options`` are those of mix_sources.
    """
    mix = mix_sources(docs, **options)
    starts = mix.pieces.filter("opens").join(mix.sources.select("source_no", F.col("source").alias("mixed_source")), "source_no")
    starts = starts.select(F.col("doc_id").alias("mixed_id"), "mixed_source", F.col("slot").alias("mixed_slot"))
    same = (F.col("doc_id") == F.col("mixed_id")) & F.col("source").eqNullSafe(F.col("mixed_source"))
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "source").join(starts, same)
    return rows.repartitionByRange("mixed_slot", "doc_id").sortWithinPartitions("mixed_slot", "doc_id").select("row.*")
