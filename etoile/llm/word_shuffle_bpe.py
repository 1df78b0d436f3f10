"""Byte-level BPE over a whole corpus in which each distinct word is encoded once.

Texts split into pre-tokens, which BPE encodes independently.  The words that
occur most are encoded first and their ids are sent to all tasks (a table of
bounded size).  All other pre-tokens travel as rows with their positions to the
task that owns the word, are encoded there once per distinct word, travel back
to their document and take their places between the frequent words.  Decoding
looks every id up in the table of token bytes.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from etoile.llm.spans import HashIndex, batched, map_texts, pre_tokens, ragged, span_hashes, text_slices

#: Most words whose ids every task holds; about 20 MB.
FREQUENT_WORDS = 1 << 19
#: The split pattern of the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: a base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def _encoding(path: str):
    import tiktoken

    return tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})


@lru_cache(maxsize=2)
def _token_bytes(path: str) -> list[bytes]:
    """The bytes of every token id."""
    ranks = read_ranks(path)
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return table


def _word_ids(path: str, words: list[str]) -> list[bytes]:
    encode = _encoding(path).encode_ordinary
    return [np.array(encode(word), dtype="<u4").tobytes() for word in words]


def _repeated_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words that occur more than once in about 16 MB of text, with their counts."""
    parts = (part for batch in batches for part in text_slices(batch.column("text")))
    for group in batched(parts, 64):
        found = []
        for part in group:
            tokens = pre_tokens(part)
            distinct, sample, counts = np.unique(tokens.hashes, return_index=True, return_counts=True)
            found.append((distinct, counts, tokens.text, tokens.starts[sample], tokens.ends[sample]))
        hashes, counts = (np.concatenate([f[i] for f in found]) for i in (0, 1))
        _, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        total = np.bincount(place, counts).astype(np.int64)
        often = np.sort(first[total > 1])
        owner = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])[often].tolist()
        starts, ends = (np.concatenate([f[i] for f in found])[often].tolist() for i in (3, 4))
        words = [found[o][2][a:b] for o, a, b in zip(owner, starts, ends, strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(total[place[often]])], ["word", "n"])


def _hashes(words: list[str]) -> np.ndarray:
    """The hashes that pre_tokens gives to these words."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths)
    return span_hashes(np.frombuffer("".join(words).encode("utf-32-le"), np.uint32), ends - lengths, ends)


class FrequentWords:
    """Ids of the words that every task knows, most frequent first."""

    def __init__(self, hashes: np.ndarray, lengths: np.ndarray, ids: np.ndarray):
        self.index = HashIndex(hashes)
        self.lengths, self.ids = lengths, ids
        self.starts = np.cumsum(lengths) - lengths

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's number from 1, or 0 for a word that is not among them."""
        return self.index.find(hashes) + 1


def frequent_words(docs: DataFrame, ranks_path: str, limit: int = FREQUENT_WORDS) -> FrequentWords:
    """The ``limit`` most frequent pre-tokens of the corpus with their ids."""
    counts = map_texts(docs.select("text"), _repeated_words, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word").to_pylist()
            if words:
                ids = pa.array(_word_ids(ranks_path, words), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(_hashes(words).view(np.int64)), ids], ["hash", "ids"])

    top = counts.orderBy(F.desc("n"), "word").limit(limit).select("word")
    found = top.mapInArrow(encode, "hash bigint, ids binary").toArrow()
    # Python objects for every word would take the driver many times the memory.
    lengths = pc.binary_length(found["ids"]).to_numpy().astype(np.int64) // 4
    ids = [np.frombuffer(b"".join(chunk.to_pylist()), "<u4") for chunk in found["ids"].chunks]
    return FrequentWords(found["hash"].to_numpy().view(np.uint64), lengths, np.concatenate([np.zeros(0, "<u4"), *ids]))


def _compressed(codes: np.ndarray, firsts: np.ndarray) -> list[bytes]:
    """Each row's word numbers in one to three bytes of seven bits, compressed."""
    sizes = 1 + (codes >= 1 << 7) + (codes >= 1 << 14)
    starts = np.concatenate(([0], np.cumsum(sizes)))
    out = np.zeros(starts[-1], np.uint8)
    for i in range(3):
        own = np.flatnonzero(sizes > i)
        out[starts[own] + i] = (codes[own] >> 7 * i) & 127 | (sizes[own] > i + 1) << 7
    data, compress = out.tobytes(), zstandard.ZstdCompressor(level=1).compress
    edges = starts[firsts].tolist()
    return [compress(data[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)]


def _expanded(data: bytes) -> np.ndarray:
    """The word numbers of one row."""
    packed = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).astype(np.int64)
    ends = np.flatnonzero(packed < 128)
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(ends)]
    codes = packed[starts] & 127
    for i in (1, 2):
        own = np.flatnonzero(ends - starts >= i)
        codes[own] |= (packed[starts[own] + i] & 127) << 7 * i
    return codes


def _id_lists(lists: list[np.ndarray | None]) -> pa.Array:
    if not len(lists) or lists[0] is None:
        return pa.nulls(len(lists), pa.list_(pa.int32()))
    ends = np.concatenate(([0], np.cumsum([len(ids) for ids in lists]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(lists).astype(np.int32)))


def encode_and_decode(docs: DataFrame, ranks_path: str, limit: int = FREQUENT_WORDS) -> DataFrame:
    """Token ids of every text and the bytes they decode to, both as digests.

    Takes ``doc_id`` and ``text`` and returns a row for each row of ``docs``:
    ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by
    commas) and ``decoded_sha256``.  NULL texts count as empty and have no
    tokens; repeated rows give repeated results; other columns are ignored.
    """
    return encode_documents(docs, ranks_path, limit).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def encode_documents(docs: DataFrame, ranks_path: str, limit: int = FREQUENT_WORDS, keep_ids: bool = False) -> DataFrame:
    """As encode_and_decode; ``keep_ids`` adds the ids themselves (``ids``)."""
    # Rows that differ in text but share an id stay apart by their checksum.
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("check", F.crc32("text"))
    known = docs.sparkSession.sparkContext.broadcast(frequent_words(docs, ranks_path, limit))

    def number_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                tokens = pre_tokens(part)
                packed = _compressed(known.value.find(tokens.hashes), tokens.firsts)
                own = batch.slice(part.first, part.last - part.first)
                yield pa.RecordBatch.from_arrays([own.column("doc_id"), own.column("check"), pa.array(packed, pa.binary())], ["doc_id", "check", "codes"])

    def rare_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                tokens = pre_tokens(part)
                rare = np.flatnonzero(known.value.find(tokens.hashes) == 0)
                row = np.searchsorted(tokens.firsts, rare, side="right") - 1
                own = batch.slice(part.first, part.last - part.first)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([tokens.word(i) for i in rare.tolist()], pa.string()),
                        own.column("doc_id").take(pa.array(row)),
                        own.column("check").take(pa.array(row)),
                        pa.array((rare - tokens.firsts[row]).astype(np.int32)),
                    ],
                    ["word", "doc_id", "check", "position"],
                )

    def encode_once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come in order of their words: each run of equal words is encoded once."""
        for batch in batches:
            runs = batch.column("word").dictionary_encode()
            ids = pa.array(_word_ids(ranks_path, runs.dictionary.to_pylist()), pa.binary()).take(runs.indices)
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in ("doc_id", "check", "position")] + [ids], ["doc_id", "check", "position", "ids"])

    numbered = map_texts(rows, number_words, "doc_id bigint, check bigint, codes binary")
    rare = map_texts(rows, rare_words, "word string, doc_id bigint, check bigint, position int")
    # A very frequent word is never rare, so no word gathers many rows in one task.
    encoded = rare.repartition("word").sortWithinPartitions("word").mapInArrow(encode_once, "doc_id bigint, check bigint, position int, ids binary")
    # Repeated rows bring the same positions and ids; the set holds them once.
    placed = encoded.groupBy("doc_id", "check").agg(F.collect_set(F.struct("position", "ids")).alias("rare"))

    def reassemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = known.value
        table = _token_bytes(ranks_path)
        names = list(map(str, range(len(table))))
        for batch in batches:
            out = []
            for codes, rare_column in zip(batch.column("codes"), batch.column("rare"), strict=True):
                codes = _expanded(codes.as_py()) - 1
                flat, starts, lengths = words.ids, words.starts, words.lengths
                if rare_column.is_valid:
                    own = rare_column.values
                    at, found = own.field("position").to_numpy(), own.field("ids").to_pylist()
                    sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
                    extra = np.frombuffer(b"".join(found), "<u4")
                    begin, count = np.zeros(len(codes), np.int64), np.zeros(len(codes), np.int64)
                    usual = codes >= 0
                    begin[usual], count[usual] = starts[codes[usual]], lengths[codes[usual]]
                    ids = np.zeros(int(count.sum() + sizes.sum()), np.uint32)
                    count[at] = sizes
                    place = np.cumsum(count) - count
                    ids[ragged(place[usual], count[usual])] = flat[ragged(begin[usual], count[usual])]
                    ids[ragged(place[at], sizes)] = extra
                else:
                    ids = flat[ragged(starts[codes], lengths[codes])] if len(codes) else np.zeros(0, np.uint32)
                listed = ids.tolist()
                text = b"".join([table[i] for i in listed])
                digest = hashlib.sha256(",".join([names[i] for i in listed]).encode()).hexdigest()
                out.append((len(listed), digest, hashlib.sha256(text).hexdigest(), ids if keep_ids else None))
            counts, ids_digests, text_digests, lists = zip(*out, strict=True) if out else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()), pa.array(text_digests, pa.string()), _id_lists(lists)],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"],
            )

    joined = numbered.join(placed, ["doc_id", "check"], "left").select("doc_id", "codes", "rare")
    return map_texts(joined, reassemble, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string, ids array<int>")

