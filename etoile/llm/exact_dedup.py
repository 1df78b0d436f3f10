"""Exact deduplication that stays even when one text makes up much of the corpus.

Copies are combined three times, each time by comparing whole texts: within a
task, within a salted digest group, and between the winners of the salts.  Only
texts that are very frequent get more than one salt.  Of these, a salt's smallest id and
number of rows meet those of the others; its list of ids stays where it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A digest is salted beyond this many rows, or beyond this share of all rows.
CROWDED_ROWS = 1_000
CROWDED_SHARE = 1 / 20_000


def normal_text(column: str = "text"):
    """The text with every run of ASCII white space as one space; NULL as empty."""
    # Single spaces are left alone, which gives the same text in less time.
    return F.regexp_replace(F.coalesce(column, F.lit("")), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def text_groups(docs: DataFrame) -> DataFrame:
    """The group of equal texts that each row of ``docs`` belongs to.

    Takes ``doc_id`` and ``text`` and returns a row for every row: ``doc_id``,
    ``keep_id`` (smallest id of the group), ``group_size``, ``kept`` and
    ``text_sha256`` of the normalised text.  NULL and empty texts form one group.
    Of rows that repeat an id within a group, one is kept.  Rows without an id are
    kept only in groups without any id, one in each.  Other columns are ignored.
    """
    texts = docs.select("doc_id", normal_text().alias("text")).withColumn("digest", F.sha2("text", 256))
    crowded_rows = max(CROWDED_ROWS, docs.count() * CROWDED_SHARE)
    # Fewer than 1 / CROWDED_SHARE digests can be crowded, so the table is small.
    crowded = texts.groupBy("digest").count().filter(F.col("count") > crowded_rows)
    crowded = crowded.select("digest", F.ceil(F.col("count") / crowded_rows).alias("salts"))
    salted = texts.join(F.broadcast(crowded), "digest", "left").withColumn("salts", F.coalesce("salts", F.lit(1)))
    salted = salted.withColumn("salt", F.pmod(F.xxhash64("doc_id"), "salts"))
    # Spark combines equal keys within each task before the shuffle.  The whole
    # text is part of the key, and a salt holds about crowded_rows ids at most.
    ids = F.array_sort(F.collect_list(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id")))
    merged = salted.groupBy("digest", "salts", "salt", "text").agg(ids.alias("ids"), F.min("doc_id").alias("first_id"), F.count("*").alias("rows"))
    # Only the winners of several salts have to meet, again with their texts.
    merged = merged.withColumn("shared_text", F.when(F.col("salts") > 1, F.col("text"))).drop("text")
    winners = merged.filter("salts > 1").groupBy("digest", "shared_text", "salts").agg(F.min("first_id").alias("least_id"), F.sum("rows").alias("all_rows"))
    winners = winners.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.col("salts") - 1))).drop("salts")
    combined = merged.join(winners, ["digest", "salt", "shared_text"], "left").select(
        F.col("digest").alias("text_sha256"),
        F.when(F.col("all_rows").isNull(), F.col("first_id")).otherwise(F.col("least_id")).alias("keep_id"),
        F.coalesce("all_rows", "rows").alias("group_size"),
        F.posexplode("ids").alias("place", "row"),
    )
    kept = F.col("row.doc_id").eqNullSafe(F.col("keep_id")) & (F.col("place") == 0)
    return combined.select(F.col("row.doc_id").alias("doc_id"), "keep_id", "group_size", kept.alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, with all its columns."""
    kept = text_groups(docs).filter("kept").select(F.col("doc_id").alias("kept_id"), F.col("text_sha256").alias("kept_digest"))
    digest = F.sha2(normal_text(), 256)
    keyed = docs.select(F.struct("*").alias("row"), "doc_id", digest.alias("text_sha256"))
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("text_sha256") == F.col("kept_digest"))
    return keyed.dropDuplicates(["doc_id", "text_sha256"]).join(kept, same, "left_semi").select("row.*")
