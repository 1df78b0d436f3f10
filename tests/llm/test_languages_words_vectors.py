"""Languages, spelling variants and whitened vectors on made-up rows, against plain versions."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from etoile.llm import cross_parsing, spelling_variants, whitening


def made_up_texts(seed: int, count: int, kinds: dict[str, str]) -> list[tuple[str, str]]:
    """Invented texts of invented languages, each with its own syllables."""
    pick = random.Random(seed)
    texts = []
    for i in range(count):
        lang = list(kinds)[i % len(kinds)]
        words = ["".join(pick.choices(kinds[lang].split(), k=pick.randint(1, 4))) for _ in range(pick.randint(15, 120))]
        texts.append((" ".join(words).capitalize() + ".", lang))
    return texts


def test_languages_of_held_out_texts(spark):
    kinds = {"aa": "on the re ing at er", "bb": "ou la re é ment er", "cc": "ung ein re at sch er"}
    texts = made_up_texts(1, 600, kinds)
    odd = [None, "", "12 !! 34", "é", "Theing onthe " * 20_000]
    rows = [(i, t, lang, "x") for i, (t, lang) in enumerate(texts)] + [(1000 + i, t, None, "x") for i, t in enumerate(odd)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, names string").repartition(3)
    languages = cross_parsing.fit(docs.filter("doc_id < 300"))
    found = {r.doc_id: r for r in cross_parsing.predict(docs.unionByName(docs), languages).collect()}
    assert len(found) == len(rows)
    assert sum(found[i].lang_pred == texts[i][1] for i in range(300, 600)) >= 297
    assert [found[1000 + i].lang_pred for i in range(5)] == ["und", "und", "und", "bb", "aa"]
    assert all(0 <= r.score <= 1 for r in found.values())


def test_phrases_are_the_longest_known_ones():
    pick = random.Random(2)
    texts = {name: "".join(pick.choices("abcd ", k=300)) for name in ("x", "y")}
    languages = cross_parsing.Languages.of({n: cross_parsing.symbols(np.frombuffer(t.encode(), np.uint8))[0].tobytes() for n, t in texts.items()})
    for _ in range(50):
        text = "".join(pick.choices("abcde", k=pick.randint(1, 60)))
        found, _ = cross_parsing.symbols(np.frombuffer(text.encode(), np.uint8))
        pieces, _ = cross_parsing.cut(found, np.array([0, len(found)]))
        for column, known in enumerate(texts.values()):
            phrases, at = 0, 0
            while at < len(text):
                end = at + 1
                while end < len(text) and text[at : end + 1] in " ".join(known.split()):
                    end += 1
                phrases, at = phrases + 1, end
            assert languages.phrases(pieces)[0, column] == phrases


def test_nothing_labelled_leaves_languages_unknown(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert cross_parsing.fit(docs) is None
    assert cross_parsing.predict(docs, None).first()[:2] == (1, "und")
    assert cross_parsing.predict(docs.limit(0), None).count() == 0


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.mark.parametrize("cell", [1 << 14, 20])
def test_variants_equal_all_pairs(spark, monkeypatch, cell):
    monkeypatch.setattr(spelling_variants, "CELL_WORDS", cell)
    monkeypatch.setattr(spelling_variants, "LEAF_WORDS", 8)
    monkeypatch.setattr(spelling_variants, "SAMPLE_WORDS", 300)
    pick = random.Random(3)
    counts: Counter = Counter()
    for _ in range(60):
        word, n = "".join(pick.choices("abcéz", k=pick.randint(6, 9))), pick.choice([4, 5, 30, 200, 3000])
        for _ in range(6):  # a chain of ever rarer misspellings
            counts[word] = max(counts[word], n)
            at = pick.randrange(len(word))
            word, n = word[:at] + pick.choice(["", "a", "ß", word[at] * 2]) + word[at + 1 :], max(4, n // pick.choice([2, 5, 7]))
    rows = [(w, "x") for w, n in counts.items() for _ in range(n)] + [(None, "x"), ("", "x")] * 9
    words = {w: n for w, n in counts.items() if n >= 5 and len(w) >= 6}
    near = {w: [o for o in words if one_edit(w, o)] for w in words}
    best = {w: min(found, key=lambda o: (-words[o], o)) for w, found in near.items() if found}
    forms = {w: o for w, o in best.items() if words[o] >= 5 * words[w]}

    def root(word: str) -> str:
        return root(forms[word]) if word in forms else word

    found = spelling_variants.group_variants(spark.createDataFrame(rows, "word string, n string").repartition(4)).collect()
    assert {tuple(r) for r in found} == {(w, n, len(near[w]), forms.get(w), words.get(forms.get(w)), root(w)) for w, n in words.items()}
    assert len(found) == len(words) and len(forms) > 20


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "ÉCOLES Strasse's naïveté-Überall x1abcdefg\nshort"), (2, None), (3, "")], "doc_id long, text string")
    assert [r.word for r in spelling_variants.letter_runs(docs).collect()] == ["École".upper()[0] + "coles", "strasse", "naïveté", "Überall", "abcdefg"]
    assert spelling_variants.group_variants(spelling_variants.letter_runs(docs)).count() == 0


def test_whitened_vectors(spark):
    pick = np.random.default_rng(4)
    mixing = pick.standard_normal((12, 12)) * np.linspace(3, 0.2, 12)
    vectors = (pick.standard_normal((400, 12)) @ mixing.T).astype(np.float32)
    rows = [(i, v.tolist(), 7) for i, v in enumerate(vectors)] + [(5, vectors[5].tolist(), 7)]
    odd = [(900, None, 0), (901, [1.0, None], 0), (902, [float("nan")] * 12, 0), (903, [float("inf")] * 12, 0), (904, [], 0)]
    frame = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>, n int").repartition(4)
    found = whitening.whiten(frame).collect()
    assert len(found) == 8 * 401
    x = np.array([[int(np.floor(1024 * float(c))) + 100_000 for c in v] for _, v, _ in rows])
    n, sums = len(x), x.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    want = (x - sums / n) @ directions / np.sqrt(values)
    signs = {r.component: np.sign(r.whitened * want[9, r.component - 1]) for r in found if r.vec_id == 9}
    for r in found:
        assert r.n == n and int(r.deviation) == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[r.vec_id], sums, strict=True))
        assert abs(r.whitened * signs[r.component] - want[r.vec_id, r.component - 1]) < 1e-9
        assert abs(r.explained - values[r.component - 1] / values.sum()) < 1e-12 and r.identity_error < 1e-9


def test_whitening_without_variance_or_rows(spark):
    schema = "vec_id long, embedding array<double>"
    same = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).collect()
    assert [(r.deviation, r.whitened, r.explained) for r in same] == [(0, 0.0, 0.0)] * 4
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0


def test_deviations_of_wide_vectors():
    x = np.array([[1 << 40, 5], [3, -(1 << 41)]])
    model = whitening.Whitening(2, x.sum(axis=0), np.zeros(0), np.zeros((2, 0)), 0.0)
    want = [sum((2 * int(a) - int(s)) ** 2 for a, s in zip(row, x.sum(axis=0), strict=True)) for row in x]
    assert model.deviations(x) == want


@pytest.mark.parametrize("size", [1, 2, 9, 40])
def test_components_equal_those_of_the_library(size):
    pick = np.random.default_rng(size)
    a = pick.standard_normal((size, size))
    for matrix in (a @ a.T, np.eye(size), np.diag(np.repeat([2.0, 1.0], size)[:size])):
        values, vectors = whitening.leading_components(matrix, 5)
        assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:5], atol=1e-12 * size)
        assert np.allclose(matrix @ vectors, vectors * values, atol=1e-11) and np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
