"""Exact top-k search by inner product with the MaxScore method.

Vectors are documents whose dimensions are terms.  Each shard holds posting lists
and the largest and smallest weight of every term, which bound what the term can
add to a score.  For each query, the terms with the smallest bounds that together
cannot lift a vector into the top k are non-essential: only vectors in the postings
of the other terms are candidates, and non-essential terms are looked up for a
candidate as long as it can still get in.  The best of all shards are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_VECTORS = 4096
QUERY_BLOCK = 4096
#: Terms looked up between two checks of the remaining bounds.
STEP = 8


class Shard:
    """Vectors with their ids in ascending order, and bounds and postings by term."""

    def __init__(self, ids: np.ndarray, weights: np.ndarray):
        self.ids, self.weights = ids, weights
        self.high, self.low = weights.max(axis=0), weights.min(axis=0)
        self.full = (weights != 0).all(axis=0)
        self.postings = [None if full else np.flatnonzero(weights[:, term]) for term, full in enumerate(self.full)]

    def candidates(self, terms: np.ndarray) -> np.ndarray:
        """Vectors in the postings of any of the terms."""
        if self.full[terms].any():
            return np.arange(len(self.ids))
        lists = [self.postings[term] for term in terms.tolist()]
        return np.unique(np.concatenate(lists)) if lists else np.zeros(0, np.int64)

    def search(self, own_id: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
        """Score and id of the k best vectors other than the query's own."""
        # What each term adds at most; vectors outside its postings get 0.
        bounds = np.maximum(np.maximum(query * self.high, query * self.low), 0)
        order = np.argsort(-bounds, kind="stable")
        rest = np.append(np.cumsum(bounds[order][::-1])[::-1], 0)
        # The strongest terms name vectors whose k-th best whole score is the first threshold.
        strong = order[:STEP]
        likely = self.weights[:, strong] @ query[strong]
        sample = np.argpartition(-likely, min(8 * k, len(likely) - 1))[: 8 * k + 1]
        sample = sample[self.ids[sample] != own_id]
        scores = np.sort(self.weights[sample] @ query)
        threshold = scores[-k] if len(scores) >= k else -np.inf
        essential = int(np.argmax(rest < threshold)) if (rest < threshold).any() else len(order)
        if rest[-1] >= threshold:  # a vector without any shared term may get in, too
            rows = np.arange(len(self.ids))
        else:
            rows = self.candidates(order[:essential])
        rows = rows[self.ids[rows] != own_id]
        scores = np.zeros(len(rows), self.weights.dtype)
        for at in range(0, len(order), STEP):
            terms = order[at : at + STEP]
            scores = scores + self.weights[np.ix_(rows, terms)] @ query[terms]
            able = scores + rest[min(at + STEP, len(order))] >= threshold
            rows, scores = rows[able], scores[able]
        best = np.lexsort((self.ids[rows], -scores))[:k]
        return [(int(scores[i]), int(self.ids[rows[i]])) for i in best.tolist()]


def _matrix(column: pa.ChunkedArray, width: int, kind: type) -> np.ndarray:
    """Weight lists as rows; shorter ones end in zeros."""
    column = column.combine_chunks()
    lengths = column.value_lengths().to_numpy()
    out = np.zeros((len(column), width), kind)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def _search_shard(k: int):
    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        rows = []
        if len(queries) and len(vectors):
            vectors = vectors.sort_by("vec_id")
            width = max(pc.max(pc.list_value_length(t["weights"])).as_py() for t in (queries, vectors))
            asked, held = (_matrix(t["weights"], width, np.int64) for t in (queries, vectors))
            # Doubles are faster and exact while every sum stays below 2**53.
            if float(np.abs(asked).max(initial=0)) * float(np.abs(held).max(initial=0)) * max(width, 1) < 2**53:
                asked, held = asked.astype(np.float64), held.astype(np.float64)
            shard = Shard(vectors["vec_id"].to_numpy(), held)
            for own_id, query in zip(queries["vec_id"].to_pylist(), asked, strict=True):
                rows += [(own_id, vec_id, score) for score, vec_id in shard.search(own_id, query, k)]
        columns = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.table(dict(zip(("query_id", "vec_id", "score"), (pa.array(c, pa.int64()) for c in columns), strict=True)))

    return search


def integer_weights(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``weights``: floor(scale * x) for each component of ``embedding``.

    Vectors that are NULL or empty or hold a NULL or non-finite component are left out.
    """
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = vectors.filter(F.col("embedding").isNotNull() & (F.size("embedding") > 0)).filter(~odd)
    return whole.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("weights"))


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """The k vectors with the highest inner product for each query.

    Both tables have ``vec_id`` and ``weights`` (integers); a query never finds
    its own id.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.
    Ties go to the smaller id; fewer vectors give fewer rows.  Missing weights at
    the end count as 0.  Scores are exact as long as they fit 63 bits.
    """
    shards = max(1, -(-vectors.count() // SHARD_VECTORS))
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    every_shard, every_block = (F.explode(F.sequence(F.lit(0), F.lit(count - 1))) for count in (shards, blocks))
    held = vectors.select("vec_id", "weights", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"), every_block.alias("block"))
    asked = queries.select("vec_id", "weights", every_shard.alias("shard"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"))
    found = asked.groupBy("shard", "block").cogroup(held.groupBy("shard", "block")).applyInArrow(_search_shard(k), "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").filter(F.col("rank") <= k)
