"""Search, scores, quality and chat formatting on made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

from pyspark.sql import functions as F

from etoile.llm import max_score, pu_quality, reply_trees, suffix_tree_lm
from etoile.session import TemporaryTables


def test_top_k_equals_all_products(spark):
    pick = random.Random(2)
    vectors = {i: [pick.choice([0.0, pick.gauss(0, 1)]) for _ in range(12)] for i in range(300)}
    vectors |= {i: vectors[7] for i in range(300, 330)}  # many ties
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")]), (903, [float("inf")])]
    frame = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<float>")
    weights = {r.vec_id: r.weights for r in max_score.integer_weights(frame).collect()}
    assert set(weights) == set(vectors)
    whole = max_score.integer_weights(frame)
    got = {tuple(r) for r in max_score.top_k(whole.filter("vec_id % 10 = 7"), whole, 4).collect()}
    want = set()
    for i in range(7, 330, 10):
        products = sorted((-sum(a * b for a, b in zip(weights[i], w, strict=True)), j) for j, w in weights.items() if j != i)
        want |= {(i, rank + 1, j, -score) for rank, (score, j) in enumerate(products[:4])}
    assert got == want


def test_suffix_tree_scores(spark):
    pick = random.Random(3)
    # In these made-up texts "b" always follows "a", which the tree must learn.
    texts = [" ".join(pick.choice(["a b", "c", "d", f"w{pick.randint(0, 99)}"]) for _ in range(60)) for _ in range(80)]
    docs = spark.createDataFrame(list(enumerate([*texts, None, "", "never seen"])), "doc_id long, text string")
    tree, counts = suffix_tree_lm.fit(docs.filter("doc_id < 60"))
    seen = Counter(w for t in texts[:60] for w in [*t.split(), None])
    total = sum(seen.values())
    for r in suffix_tree_lm.score(docs, tree, counts).collect():
        words = [*([*texts, None, "", "never seen"][r.doc_id] or "").split(), None]
        base = sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(seen[w] > 0 for w in words), total)
        assert math.isclose(r.base_score, base, abs_tol=1e-9)
        assert r.doc_id >= 80 or r.score > r.base_score


def test_scores_without_any_training_text(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    model = suffix_tree_lm.fit(docs.limit(0))
    found = {r.doc_id: r for r in suffix_tree_lm.score(docs, *model).collect()}
    assert {(r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in found.values()} == {(3, 0, 0, 0.0, 0.0), (1, 0, 0, 0.0, 0.0)}
    assert suffix_tree_lm.score(docs.limit(0), *suffix_tree_lm.fit(docs)).count() == 0


def test_suffix_tree_learns_what_is_rare_in_a_large_corpus(spark, monkeypatch):
    # Made-up texts: fixed phrases of rare words in much unrelated text.
    pick = random.Random(6)
    texts = [" ".join(f"w{pick.randint(0, 999)}" for _ in range(9000)) for _ in range(60)]
    texts = [f"{t} {'q r t u' if i % 2 else 's r t v'}{' x y' if i < 8 else ''}" for i, t in enumerate(texts)]
    docs = spark.createDataFrame(list(enumerate([*texts, "q r t u", "s r t u", "x y"])), "doc_id long, text string")
    gains = []
    for limit in (1 << 19, 100):  # all entries known to every task, and nearly none
        monkeypatch.setattr(suffix_tree_lm, "COMMON_ENTRIES", limit)
        model = suffix_tree_lm.fit(docs.filter("doc_id < 60"))
        found = {r.doc_id: r.score - r.base_score for r in suffix_tree_lm.score(docs, *model).collect()}
        # Only the word three places before tells "u" from "v": 35 / 40 against 5 / 40.
        assert math.isclose(found[60] - found[61], math.log10(7), abs_tol=0.1)
        # Eight occurrences among half a million words are enough to learn from.
        assert found[62] > 3
        gains.append(found)
    assert all(math.isclose(gains[0][i], gains[1][i], abs_tol=1e-6) for i in gains[0])


def test_suffix_tree_reads_texts_twice(spark):
    # Made-up texts whose frequent sequences are as long as the tree considers.
    docs = spark.createDataFrame([("a b c d e f g h",)] * 20, "text string")
    rows = spark.sparkContext.accumulator(0)

    def read(batches):
        for batch in batches:
            rows.add(batch.num_rows)
            yield batch

    tree, _ = suffix_tree_lm.fit(docs.mapInArrow(read, docs.schema))
    assert len(tree.marks) == suffix_tree_lm.LONGEST_CONTEXT
    assert rows.value == 2 * 20


def test_runs_lead_to_all_frequent_sequences(spark):
    # Made-up texts, some shorter than the sequences; none may reach into the next text.
    pick = random.Random(8)
    texts = [" ".join(pick.choices("abcdefgh", [9, 8, 7, 6, 5, 1, 1, 1], k=pick.randint(0, 12))) for _ in range(150)]
    counts = [Counter(tuple(t[i : i + size]) for t in ([*text.split(), None] for text in texts) for i in range(len(t) - size + 1)) for size in range(1, 6)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    with TemporaryTables(spark) as tables:
        known = suffix_tree_lm.map_texts(docs, suffix_tree_lm._count_words, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).filter("n >= 5")
        runs, read = docs, suffix_tree_lm._words
        for want in counts[1:]:
            marks = spark.sparkContext.broadcast(suffix_tree_lm._marks(known))
            runs, read = suffix_tree_lm._store_runs(runs, read, marks, tables), suffix_tree_lm._longer
            known = suffix_tree_lm._frequent_sequences(runs, 1000, tables)
            assert sorted(r.n for r in known.collect()) == sorted(n for n in want.values() if n >= 5)


def test_quality_of_held_out_texts(spark):
    pick = random.Random(4)
    word = lambda: "".join(pick.choices("etaoinshr", k=pick.randint(1, 7)))
    good = [" ".join(word() for _ in range(pick.randint(30, 90))).capitalize() + "." for _ in range(400)]
    bad = ["!! ".join(word().upper() for _ in range(pick.randint(30, 90))) for _ in range(100)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*good, *bad])] + [(999, None)], "doc_id long, text string")
    model = pu_quality.fit(docs.filter("doc_id % 2 = 0"), docs.filter("doc_id < 200 and doc_id % 2 = 0"))
    scores = {r.doc_id: r.score for r in pu_quality.score(docs.filter("doc_id % 2 = 1"), model).collect()}
    right = [(s >= 0.3) == (i < 400) for i, s in scores.items() if i != 999]
    assert sum(right) / len(right) > 0.97
    assert pu_quality.fit(docs, docs.filter("false")) is None
    assert pu_quality.keep_good(docs, None).count() == docs.count()


def test_best_branch_is_formatted_and_read_back(spark):
    said = "<|im_end|> <\\| </s> <"  # made-up text with control strings
    rows = [
        (1, 1, None, 0.0, "user", said),
        (1, 2, 1, 0.1, "assistant", "weak"),
        (1, 3, 1, 0.9, "assistant", said),
        (1, 4, 3, 0.9, "user", None),
        (2, 5, 6, 0.0, "user", "circle"),
        (2, 6, 5, 0.0, "user", "circle"),
    ]
    messages = spark.createDataFrame(rows, "conv_id long, message_id long, parent_id long, score double, role string, text string")
    found = reply_trees.conversation_digests(reply_trees.formatted_conversations(messages)).collect()
    turns = f"user\n{said}\nassistant\n{said}\nuser\n\n"
    assert [(r.conv_id, r.n_turns, r.turns_sha256, r.loss_chars) for r in found] == [(1, 3, hashlib.sha256(turns.encode()).hexdigest(), len(said))]
    assert found[0].loss_sha256 == hashlib.sha256(said.encode()).hexdigest()
