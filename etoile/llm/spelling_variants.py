"""Group words that differ by one letter, and lead each rare spelling to a frequent one.

Words are points: how often each letter occurs in them.  One edit takes at most one
letter away and adds at most one, so points of neighbours lie within a distance of two.
For every pair of equal or neighbouring lengths, a k-d tree over these points leaves
out all boxes that are farther away; the order of the letters decides about the rest.

The top of each tree is split on a bounded sample of words.  Its leaves are the cells
that tasks work on: each holds its own words and all words from elsewhere whose
neighbours may lie in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from etoile.session import stored

#: Words that a cell is meant to hold.
CELL_WORDS = 1 << 14
#: Words that the tops of all trees are split on together.
SAMPLE_WORDS = 200_000
#: Words compared at once at the end of a search.
LEAF_WORDS = 128
#: Searching words followed through a tree at once.
BLOCK_WORDS = 1 << 14
#: Words have at least this many letters and occurrences.
LEAST_LETTERS, LEAST_COUNT = 6, 5
#: A form is at least this many times as frequent as its variant.
FORM_RATIO = 5
#: Letters fall into this many dimensions, by code point; those of most Latin alphabets do not meet.
DIMENSIONS = 96


def letter_matrix(words: pa.Array, length: int) -> np.ndarray:
    """Code points of words that all have ``length`` letters, a row for each."""
    text = "".join(words.to_pylist())
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).reshape(-1, length)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """How often the letters of each dimension occur in each word."""
    rows = np.arange(len(letters))[:, None] * DIMENSIONS
    places = (rows + letters % DIMENSIONS).ravel()
    return np.bincount(places, minlength=len(letters) * DIMENSIONS).reshape(-1, DIMENSIONS).astype(np.float32)


class Node(NamedTuple):
    """A box of a k-d tree: an inner one splits a dimension after ``cut``, a leaf has a number."""

    dimension: int
    cut: float
    low: Node | None
    high: Node | None
    leaf: int


def build_tree(points: np.ndarray, leaf_size: int) -> tuple[Node, list[np.ndarray]]:
    """A k-d tree over ``points`` and the points of each leaf; equal points share a leaf."""
    leaves: list[np.ndarray] = []

    def split(rows: np.ndarray) -> Node:
        part = points[rows]
        if len(rows) > leaf_size:
            cuts = np.floor(part.mean(axis=0))
            above = (part > cuts).mean(axis=0)
            dimension = int(np.argmin(np.abs(above - 0.5)))
            high = part[:, dimension] > cuts[dimension]
            if 0 < above[dimension] < 1:
                return Node(dimension, float(cuts[dimension]), split(rows[~high]), split(rows[high]), -1)
        leaves.append(rows)
        return Node(-1, 0.0, None, None, len(leaves) - 1)

    return split(np.arange(len(points))), leaves


def reached_leaves(tree: Node, points: np.ndarray, missing: int, spare: int) -> Iterator[tuple[int, np.ndarray]]:
    """Leaves, each with the ``points`` that may have neighbours in it.

    Neighbours have at most ``missing`` letters that the point lacks, and lack at
    most ``spare`` of its letters; with 0 and 0, the leaf is the point's own.
    """
    none = np.zeros(len(points), np.float32)
    # Boxes to visit: points with the letters that they lack and have too many of there,
    # and the box's bounds in the dimensions that were split.
    todo = [(tree, np.arange(len(points)), none, none, {})]
    while todo:
        node, rows, lacking, extra, bounds = todo.pop()
        if node.leaf >= 0:
            yield node.leaf, rows
            continue
        own = points[rows, node.dimension]
        low, high = bounds.get(node.dimension, (0.0, np.inf))
        more = extra + np.maximum(own - node.cut, 0) - np.maximum(own - high, 0)
        less = lacking + np.maximum(node.cut + 1 - own, 0) - np.maximum(low - own, 0)
        for child, a, b, box in ((node.low, lacking, more, (low, node.cut)), (node.high, less, extra, (node.cut + 1, high))):
            near = np.flatnonzero((a <= missing) & (b <= spare))
            if len(near):
                todo.append((child, rows[near], a[near], b[near], {**bounds, node.dimension: box}))


def one_replaced(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether words of equal length differ in exactly one place."""
    return (a != b).sum(axis=1) == 1


def one_inserted(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether ``long`` is ``short`` with one more letter."""
    length = short.shape[1]
    head = np.logical_and.accumulate(short == long[:, :-1], axis=1).sum(axis=1)
    tail = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return head + tail >= length


def near_pairs(own: np.ndarray, others: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places (in ``others``, in ``own``) of words that differ by one edit.

    Both are letter matrices; the words of ``others`` are as long as those of
    ``own`` or one letter shorter.
    """
    same = own.shape[1] == others.shape[1]
    points = letter_counts(own)
    tree, leaves = build_tree(points, LEAF_WORDS)
    squares = (points * points).sum(axis=1)
    for first in range(0, len(others), BLOCK_WORDS):
        block = others[first : first + BLOCK_WORDS]
        searching = letter_counts(block)
        sizes = (searching * searching).sum(axis=1)
        for leaf, rows in reached_leaves(tree, searching, 1, int(same)):
            inside = leaves[leaf]
            # Squared distances: one letter more, or one changed for another, which may share a dimension.
            distance = sizes[rows, None] + squares[inside] - 2 * (searching[rows] @ points[inside].T)
            i, j = np.nonzero(distance <= 1 + same)
            a, b = rows[i], inside[j]
            right = np.flatnonzero(one_replaced(block[a], own[b]) if same else one_inserted(block[a], own[b]))
            yield a[right] + first, b[right]


def _cell_trees(words: DataFrame) -> dict[int, tuple[Node, int]]:
    """For each length of words, the top of its tree and the number of its first cell."""
    counts = {r.length: r.words for r in words.groupBy(F.length("word").alias("length")).agg(F.count("*").alias("words")).collect()}
    share = max(1, -(-sum(counts.values()) // SAMPLE_WORDS))
    sample = words.filter(F.pmod(F.xxhash64("word"), F.lit(share)) == 0).select("word").toArrow()["word"].combine_chunks()
    lengths = np.fromiter(map(len, sample.to_pylist()), np.int64, len(sample))
    trees, cells = {}, 0
    for length in sorted(counts):
        points = letter_counts(letter_matrix(sample.filter(pa.array(lengths == length)), length))
        tree, leaves = build_tree(points, max(1, CELL_WORDS // share))
        trees[length] = tree, cells
        cells += len(leaves)
    return trees


def _deal(trees: dict[int, tuple[Node, int]]):
    """A function that sends words to their own cell and to those they have to search."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.fromiter(map(len, batch.column("word").to_pylist()), np.int64, batch.num_rows)
            for length in np.unique(lengths).tolist():
                rows = np.flatnonzero(lengths == length)
                points = letter_counts(letter_matrix(batch.column("word").take(pa.array(rows)), length))
                for other, own, missing, spare in ((length, True, 0, 0), (length, False, 1, 1), (length + 1, False, 1, 0)):
                    if other not in trees:
                        continue
                    tree, first = trees[other]
                    for leaf, reached in reached_leaves(tree, points, missing, spare):
                        part = batch.take(pa.array(rows[reached]))
                        size = part.num_rows
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(size, first + leaf)), pa.array(np.full(size, own)), *part.columns], ["cell", "own", "word", "n"]
                        )

    return deal


def _search_cell(cell: pa.Table) -> pa.Table:
    """What the words that meet in a cell find there: near words, and the most frequent of them."""
    cell = cell.combine_chunks()
    words = cell["word"].to_pylist()
    counts, own = cell["n"].to_numpy(), cell["own"].to_numpy()
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    order = np.zeros(len(words), np.int64)
    order[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
    held = np.flatnonzero(own)
    finders, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    if len(held):
        length = int(lengths[held[0]])
        matrix = letter_matrix(cell["word"].take(pa.array(held)), length)
        for other in (length, length - 1):
            searching = np.flatnonzero(~own & (lengths == other))
            if len(searching) == 0:
                continue
            for a, b in near_pairs(matrix, letter_matrix(cell["word"].take(pa.array(searching)), other)):
                finders.append(searching[a])
                found.append(held[b])
                if other < length:  # longer words do not search for shorter ones
                    finders.append(held[b])
                    found.append(searching[a])
    finder, near = np.concatenate(finders), np.concatenate(found)
    best = np.lexsort((order[near], -counts[near], finder))
    finder, near = finder[best], near[best]
    _, first, n_near = np.unique(finder, return_index=True, return_counts=True)
    return pa.table(
        {
            "word": cell["word"].take(pa.array(finder[first])),
            "n_near": pa.array(n_near.astype(np.int64)),
            "form_n": cell["n"].take(pa.array(near[first])),
            "form": cell["word"].take(pa.array(near[first])),
        }
    )


def near_words(words: DataFrame) -> DataFrame:
    """For each of ``words`` (``word``, ``n``; no word twice) that has near words:

    ``n_near``, their number, and ``form`` and ``form_n``, the most frequent one
    (ties: the smallest in code-point order).
    """
    trees = _cell_trees(words)
    if not trees:
        return words.select("word", F.col("n").alias("n_near"), F.col("n").alias("form_n"), F.col("word").alias("form")).limit(0)
    last_tree, first = trees[max(trees)]
    cells = first + 1 + _leaf_count(last_tree)
    dealt = words.select("word", "n").mapInArrow(_deal(trees), "cell bigint, own boolean, word string, n bigint")
    # Cells are small but take time, so they are not put together by their size.
    parts = dealt.repartition(min(2 * cells, 20_000), "cell")
    found = parts.groupBy("cell").applyInArrow(_search_cell, "word string, n_near bigint, form_n bigint, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), F.col("form")))
    summed = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    return summed.select("word", "n_near", (-F.col("best.less")).alias("form_n"), F.col("best.form").alias("form"))


def _leaf_count(tree: Node) -> int:
    return 1 if tree.leaf >= 0 else _leaf_count(tree.low) + _leaf_count(tree.high)


def _roots(forms: DataFrame, most: int) -> DataFrame:
    """The last form that each ``word`` leads to by its ``form``, as ``root``.

    Counts grow with every step, so the chains of forms are short; each round
    doubles the steps taken.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")))
    steps = 1
    while FORM_RATIO**steps * LEAST_COUNT <= most:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
        steps *= 2
    return roots


def letter_runs(docs: DataFrame) -> DataFrame:
    """Runs of at least ``LEAST_LETTERS`` Latin letters in texts, A-Z lower-cased, with their ``doc_id``.

    NULL texts have none; a run is a row as often as it occurs.
    """
    runs = F.regexp_extract_all("text", F.lit(f"[A-Za-z\u00C0-\u00FF]{{{LEAST_LETTERS},}}+"), F.lit(0))
    upper = "".join(map(chr, range(65, 91)))
    return docs.select("doc_id", F.explode(runs).alias("run")).select("doc_id", F.translate("run", upper, upper.lower()).alias("word"))


def frequent_words(occurrences: DataFrame) -> DataFrame:
    """The distinct values of ``word`` that are long and frequent enough, with their count ``n``."""
    long_enough: Column = F.length("word") >= LEAST_LETTERS
    return occurrences.filter(long_enough).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= LEAST_COUNT)


def group_variants(occurrences: DataFrame) -> DataFrame:
    """Spelling variants among the words of a corpus (``word``, a row for each occurrence).

    Returns ``word``, ``n`` (occurrences), ``n_near`` (words that differ by one
    inserted, deleted or replaced letter), ``form`` and ``form_n`` (the most
    frequent of these, if it is at least ``FORM_RATIO`` times as frequent as the
    word, else NULL) and ``root`` (the last word that forms lead to, or the word
    itself) for every word of at least ``LEAST_LETTERS`` letters and ``LEAST_COUNT``
    occurrences.  NULL words do not count; other columns are ignored.
    """
    words = stored(frequent_words(occurrences))
    most = words.agg(F.max("n")).first()[0] or 0
    rows = words.join(near_words(words), "word", "left")
    is_form = F.col("form_n") >= FORM_RATIO * F.col("n")
    rows = stored(
        rows.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), *(F.when(is_form, F.col(c)).alias(c) for c in ("form", "form_n")))
    )
    roots = _roots(rows.filter("form is not null"), most)
    return rows.join(roots, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
