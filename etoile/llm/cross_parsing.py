"""Tell the language of texts by how well known texts of each language describe them.

A text is read from left to right and cut into phrases, each as long as possible but
still part of the labelled texts of one language.  The fewer phrases a language needs,
for its amount of labelled text, the better it fits.  A suffix automaton of each
language's texts tells in one step per byte whether the current phrase goes on.

The automata are tables of fixed size.  Tasks cut all texts into pieces, let numpy
read the same place of all pieces in all languages at once, and add the phrases up.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from etoile.llm.spans import map_texts, text_slices

#: Labelled bytes that are learned from: in all, and at most for one language.
SAMPLE_BYTES, LANGUAGE_BYTES = 1 << 18, 1 << 16
#: Languages that are learned, those with the most labelled text.
MOST_LANGUAGES = 256
#: Labelled texts are sampled in passages of this many characters.
PASSAGE = 300
#: Phrases end at least after this many bytes.
PIECE = 256
#: What unlearned languages are called.
UNKNOWN = "und"

_SPACE, _PAD = 0, 1


def _byte_symbols() -> np.ndarray:
    """Symbols of bytes: letters without case, all other signs as one, the rest of UTF-8 as it is."""
    symbols = np.zeros(256, np.uint8)
    letters = np.arange(26)
    symbols[65 + letters] = symbols[97 + letters] = 2 + letters
    symbols[128:] = 28 + np.arange(128)
    return symbols


_SYMBOLS = _byte_symbols()


def symbols(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of UTF-8 bytes, of several spaces only the first, and the places that stay."""
    found = _SYMBOLS[data]
    # Capital and small letters of the Latin-1 block differ in one bit of their second byte.
    capital = np.flatnonzero((data[1:] >= 0x80) & (data[1:] < 0x9F) & (data[:-1] == 0xC3) & (data[1:] != 0x97)) + 1
    found[capital] += 0x20
    stay = np.ones(len(found), bool)
    stay[1:] = (found[1:] != _SPACE) | (found[:-1] != _SPACE)
    return found[stay], stay


class Automaton(NamedTuple):
    """States of a suffix automaton: for each, its next states by symbol."""

    following: list[dict[int, int]]

    @classmethod
    def of(cls, text: bytes) -> Automaton:
        """The smallest automaton that knows all substrings of ``text``."""
        following: list[dict[int, int]] = [{}]
        suffix, length = [-1], [0]
        last = 0
        for symbol in text:
            new = len(following)
            following.append({})
            suffix.append(0)
            length.append(length[last] + 1)
            at = last
            while at >= 0 and symbol not in following[at]:
                following[at][symbol] = new
                at = suffix[at]
            if at >= 0:
                target = following[at][symbol]
                if length[target] == length[at] + 1:
                    suffix[new] = target
                else:
                    # Some ways to the state are no longer suffixes of each other: it is split.
                    copy = len(following)
                    following.append(dict(following[target]))
                    suffix.append(suffix[target])
                    length.append(length[at] + 1)
                    suffix[target] = suffix[new] = copy
                    while at >= 0 and following[at].get(symbol) == target:
                        following[at][symbol] = copy
                        at = suffix[at]
            last = new
        return cls(following)


class Languages(NamedTuple):
    """The automata of all languages in one table.

    ``table`` holds, for each state and symbol, twice the row of the next state, plus one if a
    phrase begins with the symbol.  ``columns`` are the symbols' columns, ``starts`` each
    language's first state and ``bits`` what a phrase costs in it.
    """

    names: list[str]
    table: np.ndarray
    columns: np.ndarray
    starts: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(cls, texts: dict[str, bytes]) -> Languages:
        """From the symbols of each language's labelled text."""
        used = sorted({_SPACE, _PAD}.union(*texts.values()))
        columns = np.full(256, len(used), np.int32)  # the last column is for symbols never seen
        columns[used] = np.arange(len(used))
        width = len(used) + 1
        tables, starts, before = [], [], 0
        for text in texts.values():
            states = Automaton.of(text).following
            root = np.full(width, before * width * 2 + 1, np.int32)
            for symbol, target in states[0].items():
                root[columns[symbol]] = (before + target) * width * 2 + 1
            table = np.tile(root, (len(states), 1))
            rows = np.repeat(np.arange(len(states)), [len(s) for s in states])
            keys = np.fromiter((k for s in states for k in s), np.int64, len(rows))
            targets = np.fromiter((t for s in states for t in s.values()), np.int64, len(rows))
            table[rows, columns[keys]] = (before + targets) * width * 2
            table[0] = root  # in the first state, no phrase has begun
            table[:, columns[_PAD]] = (before + np.arange(len(states))) * width * 2
            tables.append(table)
            starts.append(before * width)
            before += len(states)
        bits = np.log2([len(text) + 1 for text in texts.values()])
        return cls(list(texts), np.concatenate(tables).ravel(), columns, np.array(starts, np.int32), bits)

    def phrases(self, pieces: np.ndarray) -> np.ndarray:
        """Phrases of each piece (a row of symbols, padded) in each language."""
        steps = np.ascontiguousarray(self.columns[pieces].T)
        state = np.repeat(self.starts[:, None], len(pieces), axis=1)
        count = np.zeros(state.shape, np.int32)
        for step in steps:
            entry = self.table.take(state + step)
            count += entry & 1
            state = entry >> 1
        return count.T


def cut(found: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of rows that begin at ``firsts`` in ``found``, padded, and the row of each."""
    lengths = np.diff(firsts)
    counts = -(-lengths // PIECE)
    row = np.repeat(np.arange(len(lengths)), counts)
    place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    begin = firsts[row] + place * PIECE
    at = begin[:, None] + np.arange(PIECE)
    inside = at < firsts[row + 1][:, None]
    return np.where(inside, found[np.minimum(at, len(found) - 1)], _PAD) if len(row) else np.zeros((0, PIECE), np.uint8), row


def fit(labelled: DataFrame) -> Languages | None:
    """Learn languages from ``labelled`` (``text``, ``lang``); None if nothing is labelled.

    The automata take a sample of at most ``SAMPLE_BYTES``, shared by all languages, and
    at most ``LANGUAGE_BYTES`` of one.  Every passage of every text can be in it.
    """
    known = labelled.filter("text is not null and lang is not null").select("lang", "text")
    sizes = known.groupBy("lang").agg(F.sum(F.length("text")).alias("size")).filter("size > 0")
    counted = sizes.orderBy(F.desc("size"), "lang").limit(MOST_LANGUAGES).collect()
    if not counted:
        return None
    share = min(LANGUAGE_BYTES, SAMPLE_BYTES // len(counted))
    passages = known.select("lang", F.explode(F.regexp_extract_all("text", F.lit(f"(?s).{{1,{PASSAGE}}}"), F.lit(0))).alias("passage"))
    # The smallest hashes are taken; half as many again as needed, since their sizes vary.
    wanted = {r.lang: min(1.0, (1.5 * share + 20 * PASSAGE) / r.size) for r in counted}
    limit = F.create_map(*(F.lit(v) for pair in wanted.items() for v in pair))[F.col("lang")]
    order: Column = F.pmod(F.xxhash64("passage"), F.lit(1 << 40))
    taken = passages.withColumn("order", order).filter(F.col("order") < limit * (1 << 40)).distinct().toArrow()
    texts: dict[str, bytes] = {}
    for row in taken.sort_by([("lang", "ascending"), ("order", "ascending"), ("passage", "ascending")]).to_pylist():
        if len(texts.setdefault(row["lang"], b"")) < share:
            text = symbols(np.frombuffer(row["passage"].encode(), np.uint8))[0].tobytes()
            texts[row["lang"]] += (text + bytes([_SPACE]))[: share - len(texts[row["lang"]])]
    return Languages.of(texts)


def predict(docs: DataFrame, languages: Languages | None) -> DataFrame:
    """The language of each text in ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``lang_pred`` and ``score`` for every row: how much cheaper the
    text is in its language than in the next one, from 0 (as dear, or no second language) to 1.
    Texts that are NULL or hold no letter are ``und`` with score 0, and so are all if
    ``languages`` is None.  Ties go to the first name.  Repeated rows are predicted
    each; other columns are ignored.
    """
    schema = "doc_id bigint, lang_pred string, score double"
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if languages is None:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    known = docs.sparkSession.sparkContext.broadcast(languages)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = known.value
        names = pa.array(languages.names)
        for batch in batches:
            readable = batch.column("text").is_valid()
            for part in text_slices(batch.column("text")):
                rows = part.last - part.first
                has_text = readable.slice(part.first, rows)
                found, stay = symbols(part.data)
                firsts = np.concatenate(([0], np.cumsum(stay)))[part.offsets]
                pieces, row = cut(found, firsts)
                counts = languages.phrases(pieces)
                cost = np.stack([np.bincount(row, column, rows) for column in counts.T], axis=1) * languages.bits
                best = np.argmin(cost, axis=1)
                least = np.sort(cost, axis=1)[:, :2]
                second = np.maximum(least[:, -1], 1e-9)
                lang = pc.if_else(has_text, names.take(pa.array(best)), UNKNOWN)
                score = pc.if_else(has_text, pa.array((second - least[:, 0]) / second), 0.0)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(part.first, rows), lang, score], ["doc_id", "lang_pred", "score"])

    return map_texts(docs.select("doc_id", F.when(has_letter, F.col("text")).alias("text")), rate, schema)
