"""Structured Streaming jobs over the grade-entry feed.

The feed arrives as Parquet files in arrival order.  Each job reads it with
``readStream``, keeps its state in the checkpoint folder it is given, and
writes every micro-batch through :class:`BatchSink`, which makes the sink
exactly-once: a batch is staged and then renamed to ``batch_id=<n>``; a batch
replayed after a failure finds its folder already published and is skipped,
and a batch that failed half-way left only an ignored staging folder.

* :func:`dedup_feed` passes each event on once.  Redeliveries can come any
  time later, so the state keeps every event id (use the RocksDB state store
  for large feeds).
* :func:`daily_entry_counts` counts events per UTC entry day, dropping events
  received more than ``max_delay`` after entry.  Because the feed is in
  arrival order, an on-time event is never older than the latest entry time
  seen minus ``max_delay``; the watermark (one day beyond that bound) lets
  Spark finalise and drop the state of old days and of old event ids.
* :func:`subject_entry_stats` keeps running count, sum and passes per subject.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from etoile.functions.expressions import (
    MICROS_PER_DAY,
    PASS_MARK,
    cents,
    mean_of_cents,
    micros_between,
    normalized_operation,
    passed,
    utc_day,
)
from etoile.sinks.files import Files
from etoile.sources.tables import source_schema

FEED_COLUMNS = [
    "id_evenement",
    "id_note",
    "operation",
    "type_evaluation",
    "date_evaluation",
    "valeur",
    "id_etudiant",
    "id_matiere",
    "saisi_le",
    "recu_le",
]


def read_feed_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The feed as a stream, in file order.

    ``path`` is a folder receiving feed files, or a single Parquet file (read
    as its folder restricted to that file name).
    """
    reader = spark.readStream.schema(source_schema("saisie_note"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if Files(spark, path).is_file(path):
        folder, name = Files.parent_and_name(path)
        reader = reader.option("pathGlobFilter", name)
        path = folder
    return reader.parquet(path)


class BatchSink:
    """Exactly-once micro-batch sink: one published folder per batch id."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        files = Files(batch.sparkSession, self.root)
        target = f"{self.root}/batch_id={batch_id}"
        if files.exists(target):
            return  # a replay of a batch that was already published
        staging = f"{self.root}/_staging-{batch_id}-{uuid.uuid4().hex}"
        batch.write.parquet(staging)
        if not files.rename(staging, target) and not files.exists(target):
            raise RuntimeError(f"could not publish batch {batch_id} to {self.root}")

    def has_batches(self) -> bool:
        names = Files(self.spark, self.root).list_dirs(self.root)
        return any(n.startswith("batch_id=") for n in names)

    def read_all(self, schema: StructType | str) -> DataFrame:
        """Every row written by every batch (for append-mode queries)."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        if not self.has_batches():
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(self.root).select(*[f.name for f in schema.fields])

    def read_latest(self, schema: StructType | str, keys: list[str]) -> DataFrame:
        """The last row written for each key (for update-mode aggregations)."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        if not self.has_batches():
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.parquet(self.root)
        last = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
        return (
            rows.withColumn("_rank", F.row_number().over(last))
            .where(F.col("_rank") == 1)
            .select(*[f.name for f in schema.fields])
        )


def start_stream(
    df: DataFrame,
    sink: BatchSink,
    checkpoint: str,
    output_mode: str = "append",
    query_name: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Start ``df`` into ``sink``.

    Without ``every`` the query consumes what is available now and stops (a
    scheduled catch-up run); with ``every`` (for example ``"1 minute"``) it
    keeps running with a micro-batch at that interval.
    """
    writer = (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink.write_batch)
    )
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def run_to_end(df: DataFrame, sink: BatchSink, checkpoint: str, output_mode: str = "append") -> None:
    query = start_stream(df, sink, checkpoint, output_mode)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# -- streaming transformations ----------------------------------------------------


def dedup_feed(feed: DataFrame, arrival_ordered_within: str | None = None) -> DataFrame:
    """Each event once, with its ten columns unchanged.

    By default every event id stays in the state, which is exact whatever the
    delivery order.  When the feed is known to arrive in ``recu_le`` order,
    pass a delay (for example ``"1 hour"``): the state then keeps only the ids
    received within that delay of the latest arrival.  It stays exact because
    an original is never behind the watermark, and a redelivered copy carries
    its original's ``recu_le``, so it is either still in the state or behind
    the watermark, and dropped either way.
    """
    if arrival_ordered_within is None:
        return feed.dropDuplicates(["id_evenement"]).select(*FEED_COLUMNS)
    watermarked = feed.withWatermark("recu_le", arrival_ordered_within)
    return watermarked.dropDuplicatesWithinWatermark(["id_evenement"]).select(*FEED_COLUMNS)


def daily_entry_counts(feed: DataFrame, max_delay_days: int = 7) -> DataFrame:
    """Per UTC entry day: events received within ``max_delay_days`` of entry, by operation."""
    on_time = feed.where(micros_between("saisi_le", "recu_le") <= F.lit(max_delay_days * MICROS_PER_DAY))
    watermarked = on_time.withWatermark("saisi_le", f"{max_delay_days + 1} days")
    unique = watermarked.dropDuplicates(["id_evenement", "saisi_le"])
    op = normalized_operation("operation")
    counts = unique.groupBy(F.window("saisi_le", "1 day").alias("_day")).agg(
        F.count(F.lit(1)).alias("nb_evenements"),
        F.count_if(op == "INSERT").alias("nb_insert"),
        F.count_if(op == "UPDATE").alias("nb_update"),
        F.count_if(op == "DELETE").alias("nb_delete"),
    )
    return counts.select(
        utc_day(F.col("_day.start")).alias("jour"), "nb_evenements", "nb_insert", "nb_update", "nb_delete"
    )


DAILY_SCHEMA = "jour date, nb_evenements bigint, nb_insert bigint, nb_update bigint, nb_delete bigint"


def subject_entry_stats(feed: DataFrame, mark: float = PASS_MARK) -> DataFrame:
    """Running per-subject count, mean and passes of entered grade values."""
    unique = feed.dropDuplicates(["id_evenement"])
    counted = unique.where(
        normalized_operation("operation").isin("INSERT", "UPDATE") & F.col("valeur").isNotNull()
    )
    sums = counted.groupBy("id_matiere").agg(
        F.count(F.lit(1)).alias("nb_saisies"),
        F.sum(cents("valeur")).alias("_s"),
        F.count_if(passed("valeur", mark)).alias("nb_reussites"),
    )
    return sums.select(
        "id_matiere", "nb_saisies", mean_of_cents("_s", "nb_saisies").alias("moyenne"), "nb_reussites"
    )


SUBJECT_STATS_SCHEMA = "id_matiere bigint, nb_saisies bigint, moyenne double, nb_reussites bigint"
