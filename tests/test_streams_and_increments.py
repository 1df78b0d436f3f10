"""Feed streams over many micro-batches, and the incremental refresh under
different splits of the feed, against DuckDB over the whole feed."""

from __future__ import annotations

import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from etoile.plans import incremental
from etoile.plans.oracles import ORACLE_SQL
from etoile.sources.tables import Sources, source_schema
from etoile.streaming import feed as stream
from tests.compare import assert_same_rows
from tests.conftest import duck_for

CHUNKS = 5


@pytest.fixture(scope="module")
def feed_folder(spark, small_dir):
    """The feed rewritten as CHUNKS files in file order (one micro-batch each)."""
    folder = tempfile.mkdtemp(prefix="feed-")
    feed = Sources(spark, small_dir).saisie_note.withColumn("_pos", F.monotonically_increasing_id())
    rows = feed.orderBy("_pos").collect()
    size = -(-len(rows) // CHUNKS)
    for i in range(CHUNKS):
        part = [tuple(r)[:-1] for r in rows[i * size : (i + 1) * size]]
        spark.createDataFrame(part, source_schema("saisie_note")).coalesce(1).write.parquet(f"{folder}/chunk{i}")
    return folder


def _run(spark, feed_folder, build, mode):
    work = tempfile.mkdtemp(prefix="stream-")
    sink = stream.BatchSink(spark, f"{work}/sink")
    feed = stream.read_feed_stream(spark, f"{feed_folder}/chunk*", max_files_per_trigger=1)
    stream.run_to_end(build(feed), sink, f"{work}/checkpoint", output_mode=mode)
    return sink


def test_dedup_stream_passes_each_event_once(spark, small_dir, feed_folder):
    sink = _run(spark, feed_folder, stream.dedup_feed, "append")
    expected = duck_for(small_dir).execute(ORACLE_SQL["stream_dedup_grade_entries"]).df()
    assert_same_rows(sink.read_all(source_schema("saisie_note")), expected)


def test_bounded_state_dedup_is_exact_for_an_arrival_ordered_feed(spark, small_dir, feed_folder):
    sink = _run(spark, feed_folder, lambda feed: stream.dedup_feed(feed, "1 hour"), "append")
    expected = duck_for(small_dir).execute(ORACLE_SQL["stream_dedup_grade_entries"]).df()
    assert_same_rows(sink.read_all(source_schema("saisie_note")), expected)


def test_daily_counts_stream(spark, small_dir, feed_folder):
    sink = _run(spark, feed_folder, stream.daily_entry_counts, "update")
    expected = duck_for(small_dir).execute(ORACLE_SQL["stream_daily_entry_counts"]).df()
    assert_same_rows(sink.read_latest(stream.DAILY_SCHEMA, ["jour"]), expected)


def test_subject_stats_stream(spark, small_dir, feed_folder):
    sink = _run(spark, feed_folder, stream.subject_entry_stats, "update")
    expected = duck_for(small_dir).execute(ORACLE_SQL["stream_subject_stats"]).df()
    assert_same_rows(sink.read_latest(stream.SUBJECT_STATS_SCHEMA, ["id_matiere"]), expected)


def test_batch_sink_skips_a_replayed_batch(spark):
    sink = stream.BatchSink(spark, tempfile.mkdtemp(prefix="sink-"))
    sink.write_batch(spark.range(3), 0)
    sink.write_batch(spark.range(3), 0)  # replay after a failure
    sink.write_batch(spark.range(3, 5), 1)
    assert sorted(r.id for r in sink.read_all("id long").collect()) == [0, 1, 2, 3, 4]


def test_long_running_stream_with_interval_trigger(spark, small_dir, feed_folder):
    work = tempfile.mkdtemp(prefix="stream-every-")
    sink = stream.BatchSink(spark, f"{work}/sink")
    feed = stream.read_feed_stream(spark, f"{feed_folder}/chunk*", max_files_per_trigger=2)
    query = stream.start_stream(stream.dedup_feed(feed), sink, f"{work}/checkpoint", every="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    expected = duck_for(small_dir).execute(ORACLE_SQL["stream_dedup_grade_entries"]).df()
    assert_same_rows(sink.read_all(source_schema("saisie_note")), expected)


def test_daily_counts_stream_keeps_only_recent_days_in_state(spark, feed_folder):
    work = tempfile.mkdtemp(prefix="stream-state-")
    sink = stream.BatchSink(spark, f"{work}/sink")
    feed = stream.read_feed_stream(spark, f"{feed_folder}/chunk*", max_files_per_trigger=1)
    query = stream.start_stream(stream.daily_entry_counts(feed), sink, f"{work}/checkpoint", "update")
    query.awaitTermination()
    days = sink.read_latest(stream.DAILY_SCHEMA, ["jour"]).count()
    state_rows = [op["numRowsTotal"] for op in query.lastProgress["stateOperators"]]
    assert days > 100
    # The last batch keeps only the days (and event ids) inside the lateness bound.
    assert max(state_rows) < days / 3
