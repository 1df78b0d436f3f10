"""Find all documents whose sets of five-word shingles are similar, exactly.

Shingles are 64-bit hashes, and a document's set is kept in hash order.

1. Documents with equal sets are one from here on.
2. Similar sets share many of their first shingles in this order.  Counting how
   many documents hold each of those leaves only documents that may have a
   partner, and links them through their rarest shared shingles into candidate
   groups.  Widespread passages do not link documents that differ otherwise.
3. The whole sets of a group are stored in a prefix tree.  Each set walks down the
   tree, shares the overlap counted so far between all sets below a node, and
   leaves a subtree once the remaining shingles cannot reach the threshold.
   Large groups are cut into blocks, and every pair of blocks is one unit of work.
4. Links give components, in which every document finds its smallest id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from etoile.llm.id_filter import maybe_listed, not_listed
from etoile.llm.spans import TextSlice, map_texts, mixed, ragged, text_slices, words
from etoile.operators.graph import connected_components
from etoile.session import stored

SHINGLE_WORDS = 5
#: Two sets are similar if 100 * intersection >= PERCENT * union.
PERCENT = 80
#: Shared shingles asked of the compared prefixes: this many, or this share of a
#: larger set.  More of them part documents better that have only passages in
#: common, and make the prefixes longer.
SHARED, SHARED_SHARE = 33, 0.1
#: Shingles in a block of a large group.
BLOCK_SHINGLES = 1_000_000


def shingle_sets(part: TextSlice) -> Iterator[np.ndarray]:
    """Each row's distinct shingle hashes in ascending order."""
    hashes, firsts = words(part)
    factors = mixed(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)
    padded = np.concatenate((hashes, np.zeros(SHINGLE_WORDS, np.uint64)))
    rolling = np.zeros(len(hashes), np.uint64)
    for i, factor in enumerate(factors):
        rolling += padded[i : i + len(hashes)] * factor
    rolling = mixed(rolling)
    for first, last in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True):
        count = last - first
        if count >= SHINGLE_WORDS:
            yield np.unique(rolling[first : last - SHINGLE_WORDS + 1])
        elif count:
            yield mixed(np.array([(hashes[first:last] * factors[:count]).sum() + np.uint64(count)], np.uint64))
        else:
            yield np.zeros(0, np.uint64)


def prefix_length(size: int) -> int:
    """How many of its first shingles a set is compared by.

    A similar set lacks at most ``size - ceil(0.8 * size)`` of them and is at most
    1.25 times as large.  So the prefixes of two similar sets share as many as
    either set asks for, or all that the sets share.
    """
    largest_partner = size * 100 // PERCENT
    return min(size, size - -(-size * PERCENT // 100) + max(SHARED, int(np.ceil(largest_partner * SHARED_SHARE))))


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch.column("text")):
            sizes, digests, others, prefixes = [], [], [], []
            for own in shingle_sets(part):
                size = len(own)
                sizes.append(size)
                digests.append(own.sum())
                others.append(mixed(own).sum())
                prefixes.append(own[: prefix_length(size)].view(np.int64))
            ends = np.concatenate(([0], np.cumsum([len(p) for p in prefixes]))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(part.first, part.last - part.first),
                    pa.array(sizes, pa.int64()),
                    pa.array(np.array(digests, np.uint64).view(np.int64)),
                    pa.array(np.array(others, np.uint64).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(prefixes))),
                ],
                ["doc_id", "n_shingles", "digest", "other", "prefix"],
            )


def _candidate_groups(sets: DataFrame) -> DataFrame:
    """Group ids (``node``, ``component``) of the documents that may have a similar one."""
    shingles = sets.select("doc_id", F.explode("prefix").alias("shingle"))
    spread = shingles.groupBy("shingle").agg(F.count("*").alias("docs")).filter("docs > 1")
    held = shingles.join(spread, "shingle").groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("docs", "shingle"))).alias("shared"))
    held = held.join(sets.select("doc_id", "n_shingles"), "doc_id")
    # A partner shares as many as asked for, so the rarest of them is among these.
    asked = F.greatest(F.lit(SHARED), F.ceil(F.col("n_shingles") * SHARED_SHARE))
    least = F.least(F.ceil(F.col("n_shingles") * PERCENT / 100), asked).cast("int")
    rare = held.withColumn("most", F.size("shared") - least + 1).filter("most > 0")
    rare = stored(rare.select("doc_id", F.explode(F.slice("shared", 1, F.col("most"))["shingle"]).alias("shingle")))
    hubs = rare.groupBy("shingle").agg(F.min("doc_id").alias("hub"))
    links = rare.join(hubs, "shingle").filter("doc_id <> hub").select(F.col("doc_id").alias("src"), F.col("hub").alias("dst"))
    return connected_components(links)


class PrefixTree:
    """Ordered sets in a tree whose levels hold 8, 8, 16, 32, ... shingles of a set."""

    def __init__(self, sets: list[np.ndarray]):
        flat = np.concatenate(sets)
        self.vocabulary, flat = np.unique(flat, return_inverse=True)
        cuts = np.cumsum([len(s) for s in sets])[:-1]
        numbered = np.split(flat, cuts)
        keys = [s.astype(">u4").tobytes() for s in numbered]
        #: Places of the sets in the input, in the order of the tree's leaves.
        self.order = sorted(range(len(sets)), key=keys.__getitem__)
        self.sets = [numbered[i] for i in self.order]
        keys = [keys[i] for i in self.order]
        self.sizes = np.array([len(s) for s in self.sets])
        starts = np.cumsum(self.sizes) - self.sizes
        self.flat = np.concatenate(self.sets)
        self.levels = []
        alive, above, begin, end = list(range(len(keys))), {}, 0, 8
        while alive:
            firsts, owner, previous = [], {}, None
            for i in alive:
                # A set that ends here has a node of its own beside longer ones.
                prefix = keys[i][: 4 * end], self.sizes[i] <= end
                if prefix != previous:
                    firsts.append(i)
                    previous = prefix
                owner[i] = len(firsts) - 1
            firsts = np.array(firsts)
            groups = np.fromiter(owner.values(), np.int64, len(owner))
            edges = np.flatnonzero(np.diff(groups, prepend=-1))
            members = np.array(alive)
            self.levels.append(
                {
                    "start": starts[firsts] + begin,
                    "length": np.minimum(self.sizes[firsts], end) - begin,
                    "parent": np.array([above.get(i, 0) for i in firsts.tolist()]),
                    "set": firsts,
                    "last": np.append(members[edges[1:] - 1], members[-1]),
                    "smallest": np.minimum.reduceat(self.sizes[members], edges),
                    "largest": np.maximum.reduceat(self.sizes[members], edges),
                    "end": end,
                }
            )
            alive, above = [i for i in alive if self.sizes[i] > end], owner
            begin, end = end, 2 * end
        for upper, lower in zip(self.levels, self.levels[1:], strict=False):
            upper["children"] = np.searchsorted(lower["parent"], np.arange(len(upper["set"]) + 1))

    def similar(self, i: int, mask: np.ndarray) -> np.ndarray:
        """Sets after ``i`` that are similar to it; ``mask`` is an all-false work array."""
        own = self.sets[i]
        mask[own] = True
        found = []
        nodes = np.arange(len(self.levels[0]["set"]))
        overlap = np.zeros(len(nodes), np.int64)
        for level in self.levels:
            wanted = level["last"][nodes] > i
            nodes, overlap = nodes[wanted], overlap[wanted]
            if not len(nodes):
                break
            lengths = level["length"][nodes]
            hits = mask[self.flat[ragged(level["start"][nodes], lengths)]]
            overlap = overlap + np.add.reduceat(hits, np.cumsum(lengths) - lengths, dtype=np.int64)
            # similar: 100 * both >= PERCENT * (own + other - both)
            ends = level["largest"][nodes] <= level["end"]
            both, at = overlap[ends], level["set"][nodes[ends]]
            found.append(at[(100 * both >= PERCENT * (len(own) + self.sizes[at] - both)) & (at > i)])
            passed = np.searchsorted(own, self.flat[level["start"][nodes] + lengths - 1], side="right")
            most = overlap + np.minimum(level["largest"][nodes] - level["end"], len(own) - passed)
            go_on = ~ends & ((100 + PERCENT) * most >= PERCENT * (len(own) + level["smallest"][nodes]))
            nodes, overlap = nodes[go_on], overlap[go_on]
            if not len(nodes):
                break
            first, last = level["children"][nodes], level["children"][nodes + 1]
            nodes, overlap = ragged(first, last - first), np.repeat(overlap, last - first)
        mask[own] = False
        return np.concatenate(found) if found else np.zeros(0, np.int64)


def similar_links(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect all sets which similar pairs connect, at most one per set."""
    tree = PrefixTree(sets)
    mask = np.zeros(len(tree.vocabulary), bool)
    root = list(range(len(sets)))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    links = []
    for i in range(len(sets)):
        for j in tree.similar(i, mask).tolist():
            if (a := top(i)) != (b := top(j)):
                root[b] = a
                links.append((tree.order[i], tree.order[j]))
    return links


def _whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch.column("text")):
            own = batch.slice(part.first, part.last - part.first)
            sets = pa.array([s.tobytes() for s in shingle_sets(part)], pa.binary())
            yield pa.RecordBatch.from_arrays([own.column("doc_id"), own.column("units"), sets], ["doc_id", "units", "shingles"])


def _link_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come in order of their units; the sets of one unit are in memory at a time."""
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("unit", "doc_id", "shingles")), strict=True))
    for _, unit in groupby(rows, key=lambda row: row[0]):
        ids, sets = zip(*((doc_id, np.frombuffer(data, np.uint64)) for _, doc_id, data in unit), strict=True)
        links = similar_links(list(sets))
        yield pa.RecordBatch.from_arrays([pa.array([ids[i] for i, _ in links], pa.int64()), pa.array([ids[j] for _, j in links], pa.int64())], ["src", "dst"])


def similar_components(docs: DataFrame) -> DataFrame:
    """Components of documents (``doc_id``, ``text``) linked by similar shingle sets.

    Words are separated by ASCII white space, A-Z lower-cased.  A text of fewer
    than five words is one shingle; NULL and blank texts have an empty set and no
    links.  Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    id that links lead to, for every row.  Other columns are ignored.
    """
    found = stored(map_texts(docs.select("doc_id", "text"), _prefixes, "doc_id bigint, n_shingles bigint, digest bigint, other bigint, prefix array<bigint>"))
    same = ["n_shingles", "digest", "other"]
    narrow = found.select("doc_id", *same)
    firsts = narrow.filter("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first_id"))
    members = stored(narrow.join(firsts, same, "left").select("doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("first_id")))
    copies = members.filter("doc_id <> first_id").select("doc_id")
    sets = not_listed(found.filter("n_shingles > 0").select("doc_id", "n_shingles", "prefix"), copies, "doc_id")

    groups = _candidate_groups(sets).join(members.select(F.col("doc_id").alias("node"), "n_shingles"), "node")
    blocks = groups.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    placed = groups.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct("component", F.least("block", other).alias("one"), F.greatest("block", other).alias("two")),
    )
    placed = stored(placed.select(F.col("node").alias("doc_id"), pairs.alias("units")))
    texts = maybe_listed(docs.select("doc_id", "text"), placed, "doc_id").join(placed, "doc_id")
    unit = "struct<component:bigint,one:bigint,two:bigint>"
    whole = map_texts(texts, _whole_sets, f"doc_id bigint, units array<{unit}>, shingles binary")
    units = whole.select("doc_id", "shingles", F.explode("units").alias("unit")).select("doc_id", "shingles", F.concat_ws(" ", "unit.component", "unit.one", "unit.two").alias("unit"))
    ordered = units.repartition("unit").sortWithinPartitions("unit")
    links = map_texts(ordered, _link_units, "src bigint, dst bigint")
    components = connected_components(links).select(F.col("node").alias("first_id"), "component")
    return members.join(components, "first_id", "left").select("doc_id", "n_shingles", F.coalesce("component", "first_id").alias("component_id"))


def drop_similar(docs: DataFrame) -> DataFrame:
    """``docs`` with the smallest id of each component only, with all its columns."""
    dropped = stored(similar_components(docs).filter("doc_id <> component_id").select("doc_id").distinct())
    return not_listed(docs, dropped, "doc_id")
