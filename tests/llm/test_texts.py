"""Corpus operators on small made-up rows, against plain Python versions."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import regex

from etoile.llm import exact_dedup, id_filter, license_scan, ngram_join, source_mix, spans, token_files, word_shuffle_bpe

SCHEMA = "doc_id long, text string, source string, digest string, size long, word string"


def made_up_documents(count: int = 60) -> list[tuple]:
    """Invented texts: copies, near copies, odd white space, NULL, empty and one very long."""
    pick = random.Random(5)
    vocabulary = ["".join(pick.choices("abcdeé", k=pick.randint(1, 5))) for _ in range(400)]
    texts = []
    for _ in range(count):
        words = pick.choices(vocabulary, k=pick.randint(1, 120))
        texts.append(" ".join(words))
        changed = words[: max(1, len(words) - pick.randint(0, 12))]
        texts += [" ".join(changed), "\t ".join(words).upper() if pick.random() < 0.3 else "  ".join(words)]
    texts += [None, "", " \n ", "one two", "ONE  two", "it's <|endoftext|> 12,5\n\n x", " ".join(vocabulary * 60)]
    return [(i * 3, text, pick.choice(["a", "b", None]), "x", i, "y") for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up_documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_pre_tokens_follow_the_split_pattern():
    pick = random.Random(1)
    parts = ["a", "'s", "'re", "'l", "'", "t", " ", "  ", "\n", "1", "é", "漢", "!", " ", "😀"]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 12))) for _ in range(3000)]
    found = []
    for part in spans.text_slices(pa.array(texts), 500):
        tokens = spans.pre_tokens(part)
        found += [[tokens.word(i) for i in range(a, b)] for a, b in zip(tokens.firsts[:-1], tokens.firsts[1:], strict=True)]
    assert found == [regex.findall(word_shuffle_bpe.PATTERN, text) for text in texts]


def test_equal_texts_form_groups(docs, rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    want = {(i, min(ids), len(ids), i == min(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
    assert {tuple(r) for r in exact_dedup.text_groups(docs).collect()} == want
    assert exact_dedup.drop_copies(docs.unionByName(docs)).count() == len(groups)


def test_a_text_in_most_rows_is_grouped_alike_with_salts(spark, monkeypatch):
    rows = [(i if i % 50 else None, "the same  text" if i % 3 else f"text {i % 20}") for i in range(600)] + [(7, "the same text"), (None, "no id"), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    found = []
    for limit in (1_000_000, 5):
        monkeypatch.setattr(exact_dedup, "CROWDED_ROWS", limit)
        found.append(Counter(tuple(r) for r in exact_dedup.text_groups(docs).collect()))
        texts = [r.text for r in exact_dedup.drop_copies(docs).collect()]
        assert len(texts) == len({" ".join(t.split()) for t in texts}) == len({" ".join(t.split()) for _, t in rows})
    assert found[0] == found[1] and sum(found[0].values()) == len(rows)
    digest = hashlib.sha256(b"no id").hexdigest()
    assert {r: n for r, n in found[0].items() if r[4] == digest} == {(None, None, 2, True, digest): 1, (None, None, 2, False, digest): 1}


def test_rows_are_found_and_dropped_by_ids(spark, monkeypatch):
    rows = spark.createDataFrame([(i if i % 7 else None, f"t{i}", i) for i in range(400)], "doc_id long, text string, bits long")
    ids = spark.createDataFrame([(i,) for i in range(0, 900, 3)] + [(None,)], "doc_id long")
    listed = {i for i in range(400) if i % 7 and i % 3 == 0}
    for places in (1 << 26, 128):  # the small table sets almost every bit
        monkeypatch.setattr(id_filter, "PLACES", places)
        kept = id_filter.not_listed(rows, ids, "doc_id")
        assert kept.columns == rows.columns
        assert sorted(r.bits for r in kept.collect()) == sorted(set(range(400)) - listed)
        assert listed <= {r.bits for r in id_filter.maybe_listed(rows, ids, "doc_id").collect()}


@pytest.mark.parametrize("block", [1_000_000, 400])
def test_similar_documents_equal_all_pairs(docs, rows, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK_SHINGLES", block)
    sets = {}
    for doc_id, text, *_ in rows:
        words = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    least = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i, a in sets.items():
            for j, b in sets.items():
                if a and least[j] < least[i] and 100 * len(a & b) >= 80 * len(a | b):
                    least[i], changed = least[j], True
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_components(docs).collect()}
    assert got == {i: (len(s), least[i]) for i, s in sets.items()}


def test_set_that_ends_at_a_level_links_longer_ones():
    sets = [np.arange(0, 9), np.arange(1, 9), np.arange(1, 11)]
    links = ngram_join.similar_links([s.astype(np.uint64) for s in sets])
    assert {frozenset(link) for link in links} == {frozenset((0, 1)), frozenset((1, 2))}


def test_bpe_equals_the_library(docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encode = word_shuffle_bpe._encoding(path).encode_ordinary
    want = {doc_id: encode(text or "") for doc_id, text, *_ in rows}
    for limit in (1 << 19, 3):  # nearly all words known to every task, and nearly none
        got = word_shuffle_bpe.encode_documents(docs.unionByName(docs), path, limit, keep_ids=True).collect()
        assert len(got) == 2 * len(rows)
        assert all(r.ids == want[r.doc_id] and r.n_tokens == len(r.ids) for r in got)
        texts = {doc_id: hashlib.sha256((text or "").encode()).hexdigest() for doc_id, text, *_ in rows}
        assert all(r.decoded_sha256 == texts[r.doc_id] for r in got)


@pytest.mark.parametrize("bits", [1, 7, 16, 17])
def test_packed_ids_unpack_from_any_place(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 101).astype(np.uint32)
    packed = token_files.pack_ids(ids, bits)
    assert len(packed) == -(-101 * bits // 8)
    for first, last in ((0, 101), (13, 14), (50, 101), (7, 7)):
        assert token_files.unpack_ids(packed, bits, first, last).tolist() == ids[first:last].tolist()


def test_token_table_keeps_order_and_ids(spark, docs, rows, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    token_files.write_token_table(docs, f"{tmp_path}/tokens", path, 50_257, block_ids=500)
    found = {r.doc_id: r for r in token_files.read_document_index(spark, f"{tmp_path}/tokens").collect()}
    every = []
    for doc_id, text, *_ in sorted(rows):
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        crc = zlib.crc32(np.array(ids, "<u4").tobytes())
        assert tuple(found[doc_id]) == (doc_id, len(every), len(ids), crc)
        every += ids
    some = token_files.read_ids(spark, f"{tmp_path}/tokens", 490, 1700).orderBy("position").collect()
    assert [r.id for r in some] == every[490:1700]


def test_mix_meets_targets_and_repeats_no_document_too_often(docs, rows):
    found = source_mix.mixed_words(docs, block_words=50).collect()
    assert len(found) == len(rows)
    assert all(r.size == len((rows[r.doc_id // 3][1] or "").split()) and r.taken <= 2 * r.size for r in found)
    taken, target = Counter(), {}
    for r in found:
        taken[rows[r.doc_id // 3][2]] += r.taken
        target[rows[r.doc_id // 3][2]] = r.target
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert abs(sum(target.values()) - 1.5 * sum(r.size for r in found)) < 1e-3


def test_an_id_in_two_sources_is_two_documents(spark):
    rows = [(1, "a", "one two"), (1, None, "one two three four five six"), (2, "a", "one")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = {(r.doc_id, r.size): r.taken for r in source_mix.mixed_words(docs).collect()}
    # 13.5 words by weights 3 and 1: six, the most that "a" gives, and the rest.
    assert (found[1, 2] + found[2, 1], found[1, 6]) == (6, 8)
    mixed = Counter((r.doc_id, r.source) for r in source_mix.mixed_documents(docs).collect())
    assert mixed == {(1, "a"): 2, (2, "a"): 2, (1, None): 2}


def test_notices_are_found_among_other_lines(spark):
    texts = ["some words\nLicensed under CC  BY-NC 4.0\nmore", "the license of the work is under review", None, "", "released UNDER the mit license!"]
    rows = license_scan.find_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in rows} == {(0, "CC-BY-NC-4.0"), (4, "MIT")}


def test_notices_are_found_inside_longer_text(spark):
    texts = [
        "All content on this site is licensed under the MIT License unless stated otherwise.",
        "A long paragraph about the site and its authors. This work is licensed under the GNU\nGeneral Public License, version 3. It goes on\nwith more words about other things.",
        "Old parts are licensed under the Apache License, Version 1.1, as far as we know.",
        "First, licensed under CC BY 4.0, then much other text, and again licensed under CC BY 4.0 at the end of it.",
        f"Long notices repeat some words. {license_scan.NOTICES[3][1]} More words follow, " + "and more of them " * 40,
    ]
    rows = license_scan.find_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license, r.dice, r.matches) for r in rows} == {(0, "MIT", 1.0, 1), (1, "GPL-3.0", 1.0, 1), (3, "CC-BY-4.0", 1.0, 2), (4, "MIT", 1.0, 1)}


def test_related_licences_are_told_apart(spark):
    texts = {
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.": {"CC-BY-ND-4.0"},
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": {"CC-BY-4.0"},
        "This work is licensed under a Creative Commons Attribution 3.0 International License.": set(),
        "Licensed under CC BY-NC-SA 4.0. Other parts are licensed under CC BY-SA 4.0.": {"CC-BY-NC-SA-4.0", "CC-BY-SA-4.0"},
        "Licensed under CC BY-SA 3.0.": set(),
        "This work is licensed under the GNU General Public License.": {"GPL"},
        "This work is licensed under the GNU General Public License, version 2, or later.": {"GPL-2.0"},
        "This work is licensed under the GNU General Public License, version 7.": set(),
        "This work is licensed under the GNU Lesser General Public License, version 2.1.": {"LGPL-2.1"},
        "This work is licensed under the GNU Lesser General Public License.\nVersion numbers follow.": set(),
        "This fine work is licensed under the GNU Affero General Public License, version 3": {"AGPL-3.0"},
    }
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] * 2, "doc_id long, text string")
    found = defaultdict(set)
    for r in license_scan.find_notices(docs).collect():
        found[r.doc_id].add(r.license)
    assert {text: found[i] for i, text in enumerate(texts)} == texts


def test_notices_equal_all_passages(spark):
    """Every passage of a text against every template, by plain sets."""
    templates = license_scan.templates_of([(name, re.findall(r"[^\W_]+", notice.lower())) for name, notice in license_scan.NOTICES])
    pick = random.Random(8)
    texts = []
    for _ in range(60):
        template = pick.choice(templates)
        changed = [w for w in template.words if w in template.needed or pick.random() > 0.04 for w in ([w, "very"] if pick.random() < 0.04 else [w])]
        around = [" ".join(pick.choices(["a", "page", "of", "the", "license", "under"], k=pick.randint(0, 12))) for _ in range(2)]
        texts.append(f"{around[0]} {' '.join(changed)} {around[1]}".strip())

    def fits(template, passage, after):
        pairs = [f"{a} {b}" for a, b in zip(passage[:-1], passage[1:], strict=True)]
        right = {*template.needed} <= {*passage, *after} and not {*template.barred} & {*passage, *after}
        return right and license_scan.dice(pairs, template.pairs) >= 0.8

    found = defaultdict(set)
    for r in license_scan.find_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        found[r.doc_id].add(r.license)
    for i, text in enumerate(texts):
        words = text.split()
        want = {
            t.license
            for t in templates
            for a in range(len(words))
            for b in range(a + 2, min(len(words), a + 2 * len(t.words)) + 1)
            if fits(t, words[a:b], words[b : b + 2])
        }
        assert found[i] <= want
        assert bool(found[i]) == bool(want), (text, want)


def test_empty_tables_give_empty_results(nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    for result in (
        exact_dedup.text_groups(nothing),
        ngram_join.drop_similar(nothing),
        source_mix.mixed_words(nothing),
        source_mix.mixed_documents(nothing),
        license_scan.find_notices(nothing),
        word_shuffle_bpe.encode_and_decode(nothing, path),
    ):
        assert result.count() == 0
