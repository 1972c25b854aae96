"""Hard negatives, spelling variants and common lines against brute force.

All vectors, words and lines here are made up for the tests.
"""

from __future__ import annotations

import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest

from hujan.llm import common_lines, hard_negatives, spelling
from hujan.llm.shingles import shingle_sets

VECTORS = "vec_id long, label int, embedding array<float>, score string"


def expected_negatives(data, anchors):
    """Positives and negatives by sorting all rows for each anchor."""
    whole = {i: (label, [int(np.floor(256 * float(np.float32(x)))) for x in v]) for i, label, v in data}
    out = set()
    for a in anchors:
        label, own = whole[a]
        near = sorted((-sum(x * y for x, y in zip(own, v)), i) for i, (_, v) in whole.items() if i != a and len(v) == len(own))
        for positive, p in [n for n in near if whole[n[1]][0] == label][:5]:
            wanted = [n for n in near if whole[n[1]][0] != label and 30 * -positive <= 100 * -n[0] <= 90 * -positive]
            out |= {(a, p, rank, i, -positive, -s) for rank, (s, i) in enumerate(wanted[:10], 1)}
    return out


@pytest.mark.parametrize("size", [1, 5, 70])
def test_hard_negatives_match_brute_force(spark, size, monkeypatch):
    monkeypatch.setattr(hard_negatives, "GROUP", 90)
    r = np.random.default_rng(size)
    centres = r.normal(size=(4, size))
    data = [(i, int(r.integers(3)), (centres[r.integers(4)] + 0.5 * r.normal(size=size)).tolist()) for i in range(300)]
    data += [(i + 300, label, v) for i, label, v in data[:20]] + [(400, 1, [0.0] * size), (401, 2, [0.5] * (size + 1))]
    odd = [(500, None, [1.0] * size), (501, 1, None), (502, 1, []), (503, 1, [float("nan")] * size), (504, 1, [float("inf")] * size),
           (505, 1, [None] * size), (None, 1, [1.0] * size)]
    table = spark.createDataFrame([(*row, "x") for row in data + data[:9] + odd], VECTORS)
    found = hard_negatives.hard_negatives(table, table.where("vec_id % 20 = 0"))
    assert {tuple(row) for row in found.collect()} == expected_negatives(data, [i for i, *_ in data if i % 20 == 0])


def test_code_intervals_hold_the_true_products():
    r = np.random.default_rng(3)
    a, b = 50 * r.normal(size=(20, 33)), r.normal(size=(30, 33))
    b[0] = 0
    middle, slack = hard_negatives.Codes(a, 2).products(hard_negatives.Codes(b, 1))
    assert (np.abs(a @ b.T - middle) <= slack).all()


def test_hard_negatives_of_an_empty_table(spark):
    empty = spark.createDataFrame([], VECTORS)
    assert hard_negatives.hard_negatives(empty, empty).count() == 0


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same:] == b[same + 1:] or len(a) == len(b) and a[same + 1:] == b[same + 1:])


def test_near_words_share_a_signature():
    r = random.Random(1)
    for _ in range(2000):
        word = "".join(r.choice("abcé") for _ in range(r.randint(6, 9)))
        at, letter = r.randrange(len(word)), r.choice("abz")
        for near in (word[:at] + letter + word[at + 1:], word[:at] + word[at + 1:], word[:at] + letter + word[at:]):
            assert set(spelling.signatures(word)) & set(spelling.signatures(near))


def test_spelling_forms_match_brute_force(spark):
    r = random.Random(2)
    words = list({"".join(r.choice("abÉé") for _ in range(r.randint(5, 8))) for _ in range(150)})
    texts = [" ".join(r.choices(words, [1 / (i + 1) for i in range(len(words))], k=r.randint(1, 400))) for _ in range(60)]
    texts += [None, "", "1234 -- ", "abcdefgh " * 3000, "Abcdefg1" * 100, "abcdefİ " * 7]
    counts = Counter()
    for i, text in enumerate(texts):
        for word in "".join(c if c.isascii() and c.isalpha() or "À" <= c <= "ÿ" else " " for c in text or "").split():
            word = "".join(c.lower() if c.isascii() else c for c in word)
            check = zlib.crc32(f"{i}:{word}".encode())
            counts[word[:check % len(word)] + word[check % len(word) + 1:] if check % 7 == 0 else word] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    forms, expected = {}, {}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    for word, n in counts.items():
        best = min(near[word], key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 5 * n:
            forms[word] = best
    for word, n in counts.items():
        root = word
        while root in forms:
            root = forms[root]
        expected[word] = (forms.get(word), root, n, len(near[word]), counts.get(forms.get(word)))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    found = spelling.spelling_forms(docs, misprint=7)
    assert len(forms) > 5 and {row[0]: tuple(row)[1:] for row in found.collect()} == expected
    assert spelling.spelling_forms(docs.limit(0)).count() == 0


def test_roots_follow_long_ways(spark):
    links = spark.createDataFrame([(str(i), str(i + 1)) for i in range(20)], "word string, form string")
    assert {row["root"] for row in spelling.roots(links).collect()} == {"20"}


def line_key(line: str) -> bytes:
    return line.strip(" \t\n\x0b\x0c\r").encode().lower()


@pytest.mark.parametrize(("packet", "shard"), [(1 << 16, 1 << 19), (7, 5)])
def test_common_lines_match_brute_force(spark, packet, shard, monkeypatch):
    monkeypatch.setattr(common_lines, "PACKET", packet)
    monkeypatch.setattr(common_lines, "SHARD", shard)
    r = random.Random(packet)
    lines = ["", " ", " ", "É", "é", "x\r", *(f"line {i}" for i in range(40))]
    texts = ["\n".join(r.choice([str.upper, str, " {}\t".format])(r.choice(lines)) for _ in range(r.randint(1, 9))) for _ in range(90)]
    texts += [None, "", "\n\n", "line 1\n" * 20000, "alone"]
    counts = Counter(key for text in texts for key in {line_key(line) for line in (text or "").split("\n")})
    expected = {}
    for i, text in enumerate(texts):
        held = (text or "").split("\n")
        kept = [line for line in held if not line_key(line) or counts[line_key(line)] < 10]
        expected[i] = ("\n".join(kept), len(held), len(held) - len(kept))
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, lines string, document string")
    found = common_lines.without_common_lines(docs)
    assert found.columns == [*docs.columns, "kept_text", "n_lines", "n_dropped"]
    assert {row["doc_id"]: tuple(row)[4:] for row in found.collect()} == expected
    assert common_lines.without_common_lines(docs.limit(0)).count() == 0


def test_repeated_rows_are_documents_of_their_own(spark):
    docs = spark.createDataFrame([(1, "a\nb")] * 10 + [(2, "b"), (2, None), (None, "a")], "doc_id long, text string")
    found = common_lines.without_common_lines(docs)
    assert found.count() == 13 and found.where("text is not null and kept_text != ''").count() == 0


def test_an_index_answers_for_documents_it_was_not_built_from(spark):
    def named(texts):
        return spark.createDataFrame(list(enumerate(texts)), "document long, text string")
    index = common_lines.line_index(common_lines.line_packets(named(["seen\nonce"] + ["seen"] * 9)))
    found = common_lines.frequent_lines(common_lines.line_packets(named(["new\nSeen \nonce", "other"])), index, 10)
    assert [tuple(row) for row in found.collect()] == [(0, [1])]


def test_every_hash_has_its_own_place():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 5000).astype(np.uint64))
    places = common_lines.PerfectHash.of(keys).places(keys)
    assert sorted(places.tolist()) == list(range(len(keys)))


def test_hashing_texts_takes_little_memory():
    texts = [" ".join(f"word{i * j}" for i in range(1000)) for j in range(400)]
    tracemalloc.start()
    try:
        assert sum(len(found) > 0 for found in shingle_sets(texts, 5)) == 400
        assert tracemalloc.get_traced_memory()[1] < 24 << 20
    finally:
        tracemalloc.stop()
