"""Write tokenized corpora as bit-packed id blocks and read them back.

Every id takes the fewest bits that hold the vocabulary.  A token table is a
Parquet folder, so any storage that Spark reaches can hold it.  Its rows are
blocks of whole documents in ascending ``doc_id`` order:

- ``part``, ``block``: position of the block in the corpus,
- ``doc_ids``, ``n_tokens``: the documents and their numbers of ids,
- ``n_ids``, ``bits``, ``payload``: the packed ids, most significant bit first.

Because all ids have one width, the ids from ``i`` to ``j`` of a block lie at
bits ``i * bits`` to ``j * bits`` and numpy unpacks them in one step.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from etoile.llm.spans import batched, map_texts, ragged, text_slices
from etoile.llm.word_encoder import WordEncoder

BLOCK_SCHEMA = "part int, block int, doc_ids array<bigint>, n_tokens array<bigint>, n_ids bigint, bits int, payload binary"


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Ids side by side, ``bits`` bits each, most significant bit first."""
    if bits == 16:
        return ids.astype(">u2").tobytes()
    shifts = np.arange(bits - 1, -1, -1, dtype=np.uint32)
    return np.packbits((ids.astype(np.uint32)[:, None] >> shifts) & 1).tobytes()


def unpack_ids(payload: bytes, bits: int, first: int, last: int) -> np.ndarray:
    """The ids ``first`` to ``last`` (excluded) of a payload, without reading the others."""
    if bits == 16:
        return np.frombuffer(payload, ">u2", last - first, 2 * first).astype(np.uint32)
    begin = first * bits // 8
    part = np.unpackbits(np.frombuffer(payload, np.uint8)[begin : -(-last * bits // 8)])
    part = part[first * bits - 8 * begin :][: (last - first) * bits].reshape(-1, bits)
    return part @ (1 << np.arange(bits - 1, -1, -1, dtype=np.uint32))


@lru_cache(maxsize=1)
def _library_encoder(path: str) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    # Byte-level vocabularies write a space as this letter.
    after_space = np.zeros(tokenizer.get_vocab_size(), bool)
    after_space[[i for token, i in tokenizer.get_vocab().items() if token[0] == "\u0120"]] = True

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # A space and letters stay one word between others of the kind, so these are encoded
        # together, which is faster; their ids begin anew at each space.
        plain = np.fromiter((w[0] == " " and w[1:].isalpha() for w in words), bool, len(words))
        joined = ["".join(group) for group in batched(compress(words, plain), 1000)]
        found = tokenizer.encode_batch_fast(joined + list(compress(words, ~plain)), add_special_tokens=False)
        flat = np.concatenate([np.array(e.ids, np.int64) for e in found])
        cut = sum(len(e) for e in found[: len(joined)])
        starts = np.append(np.flatnonzero(after_space[flat[:cut]]), cut)
        lengths = np.zeros(len(words), np.int64)
        lengths[plain] = np.diff(starts)
        lengths[~plain] = [len(e) for e in found[len(joined) :]]
        # Back to the order of the words.
        begin = np.zeros(len(words), np.int64)
        begin[plain] = starts[:-1]
        begin[~plain] = cut + np.cumsum(lengths[~plain]) - lengths[~plain]
        return flat[ragged(begin, lengths)], lengths

    return WordEncoder(encode)


def _block_writer(tokenizer_path: str, bits: int, end_id: int, block_ids: int) -> Callable:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block = TaskContext.get().partitionId(), 0
        encoder = _library_encoder(tokenizer_path)
        docs, counts, pieces, held = [], [], [], 0

        def packed() -> pa.RecordBatch:
            ids = np.concatenate(pieces)
            row = [part, block, np.concatenate(docs), np.concatenate(counts), len(ids), bits, pack_ids(ids, bits)]
            types = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.int32(), pa.binary()]
            names = ["part", "block", "doc_ids", "n_tokens", "n_ids", "bits", "payload"]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types, strict=True)], names)

        for batch in batches:
            doc_ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for text in text_slices(batch.column("text")):
                ids, lengths = encoder.encode(text)
                ends = np.cumsum(lengths)
                pieces.append(np.insert(ids, ends, end_id))
                docs.append(doc_ids[text.first : text.last])
                counts.append(lengths + 1)
                held += len(pieces[-1])
                if held >= block_ids:
                    yield packed()
                    docs, counts, pieces, held, block = [], [], [], 0, block + 1
        if pieces:
            yield packed()

    return write


def write_token_table(
    docs: DataFrame, path: str, tokenizer_path: str, vocabulary: int, end_id: int = 0, block_ids: int = 1 << 19
) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) and write them as a token table.

    ``end_id`` follows every document.  NULL texts count as empty: they hold the
    end id alone.  Repeated rows are written as often as they occur, rows with
    equal ids in order of their texts; other columns are ignored.
    ``block_ids`` is the size from which a block is closed.
    """
    bits = max(1, (vocabulary - 1).bit_length())
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    map_texts(ordered, _block_writer(tokenizer_path, bits, end_id, block_ids), BLOCK_SCHEMA).write.parquet(path)


def block_starts(blocks: DataFrame) -> DataFrame:
    """``part``, ``block`` and ``start``: the number of ids in all blocks before."""
    inside = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("ids"))
    parts = parts.select("part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("part_start"))
    own = blocks.select("part", "block", F.coalesce(F.sum("n_ids").over(inside), F.lit(0)).alias("own_start"))
    return own.join(parts, "part").select("part", "block", (F.col("own_start") + F.col("part_start")).alias("start"))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            lengths = np.array(row["n_tokens"], dtype=np.int64)
            ends = np.cumsum(lengths)
            ids = unpack_ids(row["payload"], row["bits"], 0, row["n_ids"]).astype("<u4")
            sums = [zlib.crc32(ids[e - n : e]) for e, n in zip(ends.tolist(), lengths.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - lengths), pa.array(lengths), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )


def read_document_index(spark: SparkSession, path: str) -> DataFrame:
    """Each document's place in the corpus, number of ids and their CRC-32, from the packed ids.

    The checksum covers the ids as little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    placed = blocks.join(block_starts(blocks), ["part", "block"])
    return placed.mapInArrow(_documents, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def read_ids(spark: SparkSession, path: str, first: int, last: int) -> DataFrame:
    """The ids at corpus positions ``first`` to ``last`` (excluded), as ``position`` and ``id``.

    Only blocks that hold some of them are unpacked, and only those ids.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                a, b = max(first - row["start"], 0), min(last - row["start"], row["n_ids"])
                ids = unpack_ids(row["payload"], row["bits"], a, b)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(a, b) + row["start"]), pa.array(ids.astype(np.int64))], ["position", "id"])

    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    wanted = block_starts(blocks).filter(F.col("start") < last)
    placed = blocks.drop("doc_ids", "n_tokens").join(wanted, ["part", "block"])
    return placed.filter(F.col("start") + F.col("n_ids") > first).mapInArrow(cut, "position bigint, id bigint")
