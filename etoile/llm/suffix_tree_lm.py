"""A probabilistic suffix tree over words that scores texts.

The tree predicts a word from the longest known suffix of the words before it.
Counts cover the whole training corpus.  Every sequence seen ``LEAST_COUNT`` times
is considered: a likelihood test finds whether its last word follows the words
before it more or less often than the shorter context predicts.  Contexts with such
words are kept, have own probabilities for them and pass the rest on to the shorter
context.

A text's score is a sum over all word sequences in it: each adds what it changes as
a prediction, and as the context of the next word.  So the tree is a table of
sequences that grows with the corpus.  Tasks hold its most frequent entries; texts
meet the others in a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from etoile.llm.spans import HashIndex, TextSlice, batched, map_texts, mixed, text_slices, words
from etoile.session import TemporaryTables, shuffles_freed, stored

#: Occurrences from which a sequence can enter the tree.
LEAST_COUNT = 5
#: Most entries that every task holds; the others are joined.
COMMON_ENTRIES = 1 << 17
LONGEST_CONTEXT = 4
#: Weight of the shorter context's prediction, in occurrences.
SMOOTHING = 10.0
#: Slices of texts or runs counted together before their counts leave a task; about 16 MB.
COUNTED_SLICES = 64
#: Bits of a table that leaves out most sequences which are not frequent.
PLACES = 1 << 26
#: Most places in which sequences are counted before their exact counts.
COUNTED_PLACES = 1 << 28
#: Texts are scored in so many parts, one after the other, so that the shuffles of
#: one part at a time are on disk.
SCORED_PARTS = 4
_END = mixed(np.array([20], np.uint64))


def tokens(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of a slice with an end token after each row, and each row's first token."""
    hashes, firsts = words(part)
    return np.insert(hashes, firsts[1:], _END), firsts + np.arange(len(firsts))


def sequence_keys(context: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Keys of sequences from those of all but their last and all but their first word."""
    return mixed(context * np.uint64(0x9E3779B97F4A7C15) + mixed(shorter))


def _marks(keys: DataFrame) -> np.ndarray:
    """A bit table of fixed size in which two bits of every ``key`` are set."""
    places = F.array(*(F.shiftrightunsigned("key", shift).bitwiseAND(F.lit(PLACES - 1)) for shift in (0, 32)))
    bit = F.expr("shiftleft(1L, cast(place % 64 as int))")
    found = keys.select(F.explode(places).alias("place")).groupBy(F.shiftright("place", 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(PLACES // 64, np.int64)
    table[found["at"].to_numpy()] = found["bits"].to_numpy()
    return table.view(np.uint8)


def _bits(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys & np.uint64(8 * len(table) - 1)
    return (table[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _marked(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The places of ``keys`` that have both bits set."""
    found = np.flatnonzero(_bits(table, keys))
    return found[_bits(table, keys[found] >> np.uint64(32))]


def _sequences(hashes: np.ndarray, firsts: np.ndarray, marks: list[Broadcast]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For two words and more: last places, contexts and shorter sequences, both marked as frequent."""
    starts = np.zeros(len(hashes) + 1, bool)
    starts[firsts] = True
    at, keys = np.arange(len(hashes)), hashes
    for table in marks:
        frequent = _marked(table.value, keys)
        at, keys = at[frequent], keys[frequent]
        next_ones = np.flatnonzero((at[1:] == at[:-1] + 1) & ~starts[at[1:]])
        at, context, shorter = at[next_ones + 1], keys[next_ones], keys[next_ones + 1]
        yield at, context, shorter
        keys = sequence_keys(context, shorter)


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """What ``tokens`` finds in texts."""
    return (tokens(part) for batch in batches for part in text_slices(batch.column("text")))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in batched(_words(batches), COUNTED_SLICES):
        distinct, counts = np.unique(np.concatenate([hashes for hashes, _ in group]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(counts)], ["key", "n"])


def _neighbours(runs: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Places in ``runs`` whose sequence and the one before them follow each other in a text."""
    follows = runs != 0
    follows[1:] &= runs[:-1] != 0
    follows[firsts[firsts < len(runs)]] = False
    return np.flatnonzero(follows)


def _frequent_runs(keys: np.ndarray, firsts: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The marked ones of ``keys`` that have a marked neighbour, a zero after each run, and each text's first place."""
    held = np.flatnonzero(keys)
    marked = np.zeros_like(keys)
    held = held[_marked(marks, keys[held])]
    marked[held] = keys[held]
    last = _neighbours(marked, firsts)
    stay = np.zeros(len(keys) + 1, bool)
    stay[last] = stay[last - 1] = True
    marked[~stay[:-1]] = 0
    stay[1:] |= stay[:-1]
    return marked[stay[:-1]], np.concatenate(([0], np.cumsum(stay[:-1])))[firsts]


def _run_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Stored runs of several texts at a time, and each text's first place."""
    for batch in batches:
        for part in text_slices(batch.column("runs")):
            yield part.data.view(np.uint64), part.offsets // 8


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[np.ndarray, np.ndarray]]]:
    """Contexts and shorter sequences of all sequences of one word more than those in runs, in groups."""
    found = ((runs, _neighbours(runs, firsts)) for runs, firsts in _run_slices(batches))
    return batched(((runs[last - 1], runs[last]) for runs, last in found), COUNTED_SLICES)


def _longer(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys of all sequences of one word more than those in runs, at the places of their last words."""
    for runs, firsts in _run_slices(batches):
        last, keys = _neighbours(runs, firsts), np.zeros_like(runs)
        keys[last] = sequence_keys(runs[last - 1], runs[last])
        yield keys, firsts


def _store_runs(source: DataFrame, read: Callable, marks: Broadcast, tables: TemporaryTables) -> DataFrame:
    """The marked sequences that follow each other in texts, among those that ``read`` finds in ``source``.

    Later passes read these runs, which get shorter with each word more, and not the texts.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, firsts in read(batches):
            runs, firsts = _frequent_runs(keys, firsts, marks.value)
            buffers = [None, pa.py_buffer((8 * firsts).astype(np.int32)), pa.py_buffer(runs)]
            yield pa.RecordBatch.from_arrays([pa.Array.from_buffers(pa.binary(), len(firsts) - 1, buffers)], ["runs"])

    return tables.store(map_texts(source, find, "runs binary"))


def _add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        context, shorter = (batch.column(c).to_numpy().view(np.uint64) for c in ("context", "shorter"))
        yield pa.RecordBatch.from_arrays([pa.array(sequence_keys(context, shorter).view(np.int64)), *batch.columns], ["key", *batch.schema.names])


def _maybe_frequent(runs: DataFrame, total: int) -> np.ndarray:
    """A bit table in which all frequent sequences of one word more than those in ``runs`` are marked, and few others.

    Most sequences are rare.  Two bytes for each are enough to count how often the
    places of a table are hit; only sequences of places that are hit often need more.
    """
    places = min(max(1 << 16, 1 << int(total).bit_length()), COUNTED_PLACES)
    def hit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _pairs(batches):
            keys = np.concatenate([sequence_keys(*pair) for pair in group])
            hits = np.sort((keys & np.uint64(places - 1)).astype(np.uint32))
            # More than LEAST_COUNT hits of one place say no more than these.
            hits = np.concatenate((hits[:LEAST_COUNT], hits[LEAST_COUNT:][hits[LEAST_COUNT:] != hits[:-LEAST_COUNT]]))
            cuts = np.searchsorted(hits, np.arange(0, places + 1, 1 << 16))
            low = hits.astype(np.uint16)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(cuts) - 1)), pa.array([low[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())], ["part", "hits"]
            )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch.column("part").to_pylist(), batch.column("hits").to_pylist(), strict=True))
        for part, found in groupby(rows, key=lambda row: row[0]):
            counts = np.zeros(1 << 16, np.int64)
            for _, hits in found:
                counts += np.bincount(np.frombuffer(hits, np.uint16), minlength=1 << 16)
            bits = np.packbits(counts >= LEAST_COUNT, bitorder="little").tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([bits], pa.binary())], ["part", "bits"])

    hits = map_texts(runs, hit, "part bigint, hits binary").repartition("part").sortWithinPartitions("part")
    table = np.zeros((places >> 16, 1 << 13), np.uint8)
    with shuffles_freed(runs.sparkSession):
        found = hits.mapInArrow(add, "part bigint, bits binary").toArrow()
    for part, bits in zip(found["part"].to_pylist(), found["bits"], strict=True):
        table[part] = np.frombuffer(bits.as_buffer(), np.uint8)
    return table.ravel()


def _frequent_sequences(runs: DataFrame, total: int, tables: TemporaryTables) -> DataFrame:
    """Exact counts of the frequent sequences of one word more than those in ``runs``."""
    maybe = runs.sparkSession.sparkContext.broadcast(_maybe_frequent(runs, total))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _pairs(batches):
            found = []
            for context, shorter in group:
                keys = sequence_keys(context, shorter)
                wanted = np.flatnonzero(_bits(maybe.value, keys))
                found.append((context[wanted], shorter[wanted], keys[wanted]))
            context, shorter, keys = (np.concatenate(side) for side in zip(*found, strict=True))
            _, one, counts = np.unique(keys, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(context[one].view(np.int64)), pa.array(shorter[one].view(np.int64)), pa.array(counts)], ["context", "shorter", "n"]
            )

    counted = map_texts(runs, count, "context bigint, shorter bigint, n bigint")
    summed = counted.groupBy("context", "shorter").agg(F.sum("n").alias("n")).filter(F.col("n") >= LEAST_COUNT)
    counts = tables.store(summed.mapInArrow(_add_keys, "key bigint, context bigint, shorter bigint, n bigint"))
    maybe.destroy()
    return counts


def _predictions(sequences: DataFrame, known: DataFrame, total: int, tables: TemporaryTables) -> tuple[DataFrame, DataFrame]:
    """What ``sequences`` predict, and the entries that they add to the tree.

    The first table has the count and the log10 probability (``likely``) of the last
    word of every sequence; ``known`` has the same for sequences of one word less.
    """
    rows = sequences.join(known.select(F.col("key").alias("shorter"), F.col("likely").alias("before")), "shorter")
    rows = rows.join(known.select(F.col("key").alias("context"), F.col("n").alias("seen")), "context")
    before = F.pow(F.lit(10.0), "before")
    rows = rows.withColumn("share", (F.col("n") + SMOOTHING * before) / (F.col("seen") + SMOOTHING))
    others = F.greatest(1 - F.col("share"), F.lit(1e-12)) / F.greatest(1 - before, F.lit(1e-12))
    # Log-likelihood that an own probability adds, against the cost of a parameter.
    gain = F.col("n") * (F.log10("share") - F.col("before")) + (F.col("seen") - F.col("n")) * F.log10(others)
    rows = tables.store(rows.select("key", "context", "n", "seen", "before", F.when(gain > np.log10(total) / 2, F.col("share")).alias("share")))
    left = [F.greatest(1 - F.sum(share), F.lit(1e-12)) for share in (F.col("share"), before)]
    # A context with own probabilities passes the rest on to the shorter context.
    own = rows.filter("share is not null")
    contexts = tables.store(own.groupBy("context").agg(F.log10(left[0] / left[1]).alias("passed_on"), F.max("seen").alias("uses")))
    passed_on = contexts.select("context", "passed_on")
    likely = F.coalesce(F.log10("share"), F.col("before") + F.coalesce("passed_on", F.lit(0.0)))
    predicted = tables.store(rows.join(passed_on, "context", "left").select("key", "n", likely.alias("likely")))
    none = F.lit(0).cast("long").alias("n")
    added = own.join(passed_on, "context").select("key", none, F.col("n").alias("uses"), (F.log10("share") - F.col("before") - F.col("passed_on")).alias("gain"))
    added = tables.store(added.unionByName(contexts.select(F.col("context").alias("key"), none, "uses", F.col("passed_on").alias("gain"))))
    tables.remove(rows, contexts)
    return predicted, added


class SuffixTree(NamedTuple):
    """What every task holds: the most frequent entries, and bit tables of all others."""

    index: HashIndex
    base: np.ndarray
    seen: np.ndarray
    gain: np.ndarray
    #: Bit tables of the frequent sequences of one word, two words and so on, each sent to tasks once.
    marks: list[Broadcast]
    #: Entries that are not among the most frequent.
    joined: np.ndarray
    total: int
    ground: float


def fit(docs: DataFrame) -> tuple[SuffixTree, DataFrame]:
    """The tree learned from ``docs`` (``text``): what tasks hold of it, and all its entries.

    An entry has its ``key``, the count ``n`` if it is a word, and ``gain``, which
    each occurrence in a text adds to the log10 probability.
    """
    with TemporaryTables(docs.sparkSession) as tables:
        runs, read = docs.select("text"), _words
        counts = map_texts(runs, _count_words, "key bigint, n bigint")
        counts = tables.store(counts.groupBy("key").agg(F.sum("n").alias("n")))
        total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        ground = total + distinct + 1.0
        known = counts.filter(F.col("n") >= LEAST_COUNT).withColumn("likely", F.log10((F.col("n") + 1) / F.lit(ground)))
        word_entries = counts.select("key", "n", F.col("n").alias("uses"), F.lit(0.0).alias("gain"))
        entries = [word_entries.filter(F.col("n") >= LEAST_COUNT)]
        marks: list[Broadcast] = []
        while len(marks) < LONGEST_CONTEXT and not known.isEmpty():
            marks = [*marks, docs.sparkSession.sparkContext.broadcast(_marks(known))]
            before, runs = runs, _store_runs(runs, read, marks[-1], tables)
            tables.remove(before)
            read = _longer
            sequences = _frequent_sequences(runs, total, tables)
            predicted, added = _predictions(sequences, known, total, tables)
            tables.remove(sequences, known)
            known = predicted
            entries.append(added)
        table = reduce(DataFrame.unionByName, entries).groupBy("key").agg(F.sum("n").alias("n"), F.max("uses").alias("uses"), F.sum("gain").alias("gain"))
        # Rarer words are no contexts, so that each has one entry.
        table = stored(table.unionByName(word_entries.filter(F.col("n") < LEAST_COUNT)))
    common = table.orderBy(F.desc("uses"), "key").limit(COMMON_ENTRIES).toArrow()
    least = common["uses"][-1].as_py() if len(common) else 0
    seen = common["n"].to_numpy()
    tree = SuffixTree(
        HashIndex(common["key"].to_numpy().astype(np.int64).view(np.uint64)),
        np.log10((seen + 1) / ground),
        seen > 0,
        common["gain"].to_numpy(),
        marks,
        _marks(table.filter((F.col("uses") <= least) & (F.col("gain") != 0))),
        total,
        ground,
    )
    return tree, table.select("key", "n", "gain")


_RATED = "row bigint, doc_id bigint, key bigint, n_tokens bigint, n_known bigint, base double, sum double"


def _summed(rated: DataFrame, entries: DataFrame, tree: SuffixTree) -> DataFrame:
    """Scores of texts from what tasks found and the entries that they left open."""
    joined = rated.join(entries, "key", "left")
    count = F.coalesce("n", F.lit(0))
    summed = joined.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"),
        F.max("n_tokens").alias("n_tokens"),
        F.sum(F.when(F.col("base").isNull(), (count > 0).cast("long")).otherwise(F.coalesce("n_known", F.lit(0)))).alias("n_known"),
        F.sum(F.coalesce("base", F.log10((count + 1) / F.lit(tree.ground)))).alias("base_score"),
        F.sum(F.col("sum") + F.coalesce("gain", F.lit(0.0))).alias("gain"),
    )
    return summed.select(
        "doc_id", "n_tokens", "n_known", F.lit(tree.total).cast("long").alias("train_tokens"), "base_score", (F.col("base_score") + F.col("gain")).alias("score")
    )


def score(docs: DataFrame, tree: SuffixTree, entries: DataFrame) -> DataFrame:
    """Log10 probabilities of texts (``doc_id``, ``text``) without and with context.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` and ``score`` for every row.  A token's base
    probability is its count plus one over all training tokens plus the number of
    distinct ones plus one.  NULL texts count as empty and hold the end token.
    """
    known, marks = docs.sparkSession.sparkContext.broadcast(tree._replace(marks=[])), tree.marks

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, row_number = known.value, TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in text_slices(batch.column("text")):
                hashes, firsts = tokens(part)
                rows = len(firsts) - 1
                row = np.repeat(np.arange(rows), np.diff(firsts))
                at = tree.index.find(hashes)
                common = np.flatnonzero(at >= 0)
                rare = np.flatnonzero(at < 0)
                # Without any row to count, numpy returns whole numbers.
                base = np.bincount(row[common], tree.base[at[common]], rows).astype(np.float64)
                gain = np.bincount(row[common], tree.gain[at[common]], rows).astype(np.float64)
                n_known = np.bincount(row[common], tree.seen[at[common]], rows).astype(np.int64)
                far_rows, far_keys = [], []
                for last, context, shorter in _sequences(hashes, firsts, marks):
                    keys = sequence_keys(context, shorter)
                    at = tree.index.find(keys)
                    held = np.flatnonzero(at >= 0)
                    gain += np.bincount(row[last[held]], tree.gain[at[held]], rows)
                    far = np.flatnonzero(at < 0)
                    far = far[_marked(tree.joined, keys[far])]
                    far_rows.append(row[last[far]])
                    far_keys.append(keys[far])
                far_row, far_key = (np.concatenate([np.zeros(0, kind), *found]) for found, kind in ((far_rows, np.int64), (far_keys, np.uint64)))
                own = np.arange(rows) + row_number
                row_number += rows
                others = len(rare) + len(far_row)
                empty = pa.nulls(others, pa.int64())
                # A row for each text with what is known here, then one for each rare word
                # and each sequence that may be in the table.  Only words have no base yet.
                # A text's key is spread like word hashes and meets no entry.
                columns = {
                    "row": [pa.array(own), pa.array(own[np.concatenate((row[rare], far_row))])],
                    "doc_id": [batch.column("doc_id").slice(part.first, rows), empty],
                    "key": [pa.array(mixed(own.astype(np.uint64)).view(np.int64)), pa.array(np.concatenate((hashes[rare], far_key)).view(np.int64))],
                    "n_tokens": [pa.array(np.diff(firsts)), empty],
                    "n_known": [pa.array(n_known), empty],
                    "base": [pa.array(base), pa.nulls(len(rare), pa.float64()), pa.array(np.zeros(len(far_row)))],
                    "sum": [pa.array(gain), pa.array(np.zeros(others))],
                }
                yield pa.RecordBatch.from_arrays([pa.concat_arrays(c) for c in columns.values()], list(columns))

    part = F.pmod(F.xxhash64("doc_id"), F.lit(SCORED_PARTS))
    parts = [_summed(map_texts(docs.filter(part == i).select("doc_id", "text"), rate, _RATED), entries, tree) for i in range(SCORED_PARTS)]
    return reduce(DataFrame.unionByName, map(stored, parts))


def fold(folds: int, column: str = "doc_id") -> Column:
    """A stable fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.coalesce(F.crc32(F.col(column).cast("string")), F.lit(0)) % folds
