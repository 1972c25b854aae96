"""Text operators against brute force, exact round trips and held-out accuracy.

All texts, pages and vectors here are made up for the tests, odd and damaged ones included.
"""

from __future__ import annotations

import gzip
import itertools
import os
import math
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hujan.llm import (archives, fingerprints, html_text, language, mixing, near_duplicates, packing, queries, repeats,
                       toxicity, vector_search)
from hujan.llm.shingles import shingle_sets
from hujan.llm.storage import bounded_by

DOCS = "doc_id long, text string, source string, size string"


def rows(spark, texts, source=lambda i: "a"):
    """Documents with an extra column whose name clashes with inner ones."""
    return spark.createDataFrame([(i, t, source(i), "x") for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def odd_texts():
    r = random.Random(5)
    words = ["".join(r.choice("abcdeé") for _ in range(r.randint(1, 6))) for _ in range(60)]
    base = [" ".join(r.choice(words) for _ in range(r.randint(1, 60))) for _ in range(40)]
    out = [None, "", "  \n ", "one", "One", "x " * 5000, *base, *base[:15]]
    for text in base[:25]:
        changed = text.split(" ")
        changed[r.randrange(len(changed))] = "changed"
        out.append(" ".join(changed))
    return out


@pytest.mark.parametrize("words", [4, 5])
def test_near_duplicates_match_brute_force(spark, odd_texts, words):
    sets = [set(held.tolist()) for held in shingle_sets(odd_texts, words)]
    group = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    found = near_duplicates.near_duplicates(rows(spark, odd_texts), words=words).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {
        i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_one_document_of_each_group_stays(spark, odd_texts):
    docs = rows(spark, odd_texts)
    left = near_duplicates.without_near_duplicates(docs.unionByName(docs))
    kept = near_duplicates.near_duplicates(docs).where("kept").count()
    assert left.columns == docs.columns and left.count() == kept


def test_near_duplicates_among_very_long_texts(spark, monkeypatch):
    """Sets of several pieces, and a bucket that its size alone cuts into blocks."""
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 10_000)
    r = random.Random(8)
    long = [str(r.randrange(10**6)) for _ in range(4000)]
    texts = []
    for i in range(12):
        changed = list(long)
        for at in r.sample(range(4000), 20 * i):
            changed[at] = "changed"
        texts.append(" ".join(changed))
    texts += ["w " * 700_000, " ".join(map(str, range(180_000))), " ".join(map(str, range(180_001)))]
    sets = [set(held.tolist()) for held in shingle_sets(texts, 5)]
    group = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    found = near_duplicates.near_duplicates(rows(spark, texts)).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == dict(enumerate(group)) and len(set(group)) < len(group)


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(90, 110)] + [(7, 7)]
    found = {r["node"]: r["label"] for r in near_duplicates.components(spark.createDataFrame(edges, "x long, y long")).collect()}
    assert len({found[i] for i in range(31)}) == 1 and len({found[i] for i in range(90, 110)}) == 1
    assert found[0] != found[90]


@pytest.mark.parametrize("depth", [7, 30])
def test_repeats_match_brute_force(spark, depth):
    r = random.Random(depth)
    parts = ["".join(r.choice("ab") for _ in range(r.randint(5, 60))) for _ in range(5)]
    texts = [None, "", "a" * 90, "xyz" * 20, *("".join(
        r.choice(parts) if r.random() < 0.4 else "".join(r.choice("cdefé ") for _ in range(r.randint(0, 40)))
        for _ in range(r.randint(0, 5))) for _ in range(80))]
    data = [(t or "").encode() for t in texts]
    starts = Counter(d[i:i + depth] for d in data for i in range(len(d) - depth + 1))
    expected = []
    for held in data:
        gone = {j for i in range(len(held) - depth + 1) if starts[held[i:i + depth]] > 1 for j in range(i, i + depth)}
        expected.append((bytes(b for i, b in enumerate(held) if i not in gone), len(gone), sum(i - 1 not in gone for i in gone)))
    found = repeats.without_repeats(rows(spark, texts), depth=depth).orderBy("doc_id").collect()
    assert [(bytes(f["kept"]), f["n_removed"], f["n_spans"]) for f in found] == expected


def test_repeated_words_are_cut_at_word_borders(spark):
    passage = " ".join(f"w{i}" for i in range(12))
    texts = [f"first {passage} end", f"other  {passage.upper()}", "nothing of it"]
    found = repeats.without_repeats(rows(spark, texts), depth=10, unit="words").orderBy("doc_id").collect()
    assert [bytes(r["kept"]).decode() for r in found] == ["first  end", "other  ", "nothing of it"]


def test_packing_covers_every_token_once(spark, odd_texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [*odd_texts, "a   b", "end  ", "\n\n \n x", "don't  it's 12\n\n\nq", "a <|endoftext|> b<|endoftext|>", "<|endoftext"]
    found = packing.pack(rows(spark, texts)).collect()
    for i, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_OF_TEXT], "<u4")
        own = sorted((r for r in found if r["doc_id"] == i), key=lambda r: r["start"])
        assert [r["start"] for r in own] == [0, *np.cumsum([r["length"] for r in own])[:-1]]
        assert sum(r["length"] for r in own) == len(ids) == own[0]["doc_tokens"]
        assert all(zlib.crc32(ids[r["start"]:r["start"] + r["length"]].tobytes()) == r["ids_crc32"] for r in own)
    for _, held in itertools.groupby(sorted(found, key=lambda r: (r["sequence_id"], r["offset"])), lambda r: r["sequence_id"]):
        end = 0
        for r in held:
            assert r["offset"] == end
            end += r["length"]
        assert end <= 2048


def test_short_texts_fill_their_sequences(spark):
    docs = spark.range(9000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, "one").alias("text"))
    found = packing.pack(docs)
    tokens, sequences = found.agg(F.sum("length"), F.countDistinct("sequence_id")).first()
    assert found.count() == 9000 and sequences <= tokens / 2048 + 2


@pytest.mark.parametrize("seed", range(4))
def test_patterns_cover_the_histogram_with_little_waste(seed):
    r = random.Random(seed)
    counts = {size: r.randint(1, 900) for size in range(1, 257)}
    plan = packing.patterns(counts)
    covered = Counter()
    for pattern, times in plan:
        assert sum(size * n for size, n in pattern.items()) <= 256 and times > 0
        for size, n in pattern.items():
            covered[size] += n * times
    assert covered == counts
    assert sum(n for _, n in plan) <= 1.03 * sum(s * n for s, n in counts.items()) / 256 + 1


def test_mix_reaches_its_targets(spark):
    r = random.Random(2)
    texts = [None if i % 17 == 0 else "w " * r.randint(0, 50) for i in range(300)]
    docs = rows(spark, texts, lambda i: None if i % 9 == 0 else "abc"[min(i % 7, 2)])
    sized = docs.select("doc_id", "source", mixing.word_count("text").alias("size"))
    found = mixing.allot(sized, "doc_id").collect()
    assert sum(f["size"] for f in found) == sum(len((t or "").split()) for t in texts)
    for source in {f["source"] for f in found}:
        own = [f for f in found if f["source"] == source]
        assert abs(sum(f["taken"] for f in own) - own[0]["target"]) <= 1
        assert own[0]["target"] <= 3 * own[0]["source_size"] and all(f["taken"] <= 3 * f["size"] for f in own)
    assert sorted(map(str, found)) == sorted(map(str, mixing.allot(sized, "doc_id").collect()))
    assert mixing.repeated(docs, "doc_id", "text", "source").columns == docs.columns


def test_neighbours_match_brute_force(spark):
    g = np.random.default_rng(1)
    vectors = g.normal(size=(300, 8)).astype(np.float32).tolist()
    vectors[3], vectors[7], vectors[11], vectors[20] = None, [0.0] * 8, [float("nan")] * 8, vectors[21]
    table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = vector_search.nearest(table, table.where("vec_id % 20 = 0"), k=5).collect()
    good = {i: np.array(v, float) for i, v in enumerate(vectors) if i not in (3, 7, 11)}
    for query in (i for i in good if i % 20 == 0):
        scores = {i: vector_search.exact_products(good[query][None], v[None])[0] for i, v in good.items() if i != query}
        best = sorted(scores, key=lambda i: (-scores[i], i))[:5]
        own = sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])
        assert [(r["vec_id"], r["score"]) for r in own] == [(i, scores[i]) for i in best]


def test_fingerprints_follow_similarity(spark):
    base = [f"w{i}" for i in range(300)]
    texts = [" ".join(base), " ".join(base[:270] + ["z"] * 30), " ".join(reversed(base)), None, ""]
    docs = rows(spark, texts)
    prints = [r[0][0] for r in docs.orderBy("doc_id").select(fingerprints.fingerprints(F.col("text"))).collect()]
    assert prints[3] == prints[4] and len(set(prints)) == 4
    pair = spark.createDataFrame([(prints[0], p) for p in prints], "a string, b string")
    near = [r[0] for r in pair.select(fingerprints.likeness(F.col("a"), F.col("b"))).collect()]
    assert near[0] == 1 and 0.7 < near[1] < 1 and near[2] < 0.1 and near[3] < 0.1
    twins = fingerprints.resembling(docs, "doc_id", "text").collect()
    assert [(r["doc_id"], r["twin"]) for r in twins] == [(1, 0)] and twins[0]["jaccard"] >= 0.8


def test_resembling_pages_of_one_template_match_brute_force(spark):
    texts = []
    for i in range(560):
        own = [f"p{i - i % 2 if i % 20 < 2 else i}w{j}" for j in range(30)]
        texts.append(" ".join([f"t{j}" for j in range(170)] + own[:25] + (["edited"] * 5 if i % 2 else own[25:])))
    sets = [set(held.tolist()) for held in shingle_sets(texts, 5)]
    expected = {(b, a) for a, b in itertools.combinations(range(len(sets)), 2) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    found = fingerprints.resembling(rows(spark, texts), "doc_id", "text").collect()
    assert len(expected) == 28 and {(r["doc_id"], r["twin"]) for r in found} == expected


PAGE = """<html><head><title>t</title><style>p{}</style></head><body><header>Site name</header><nav><a href="/">Home</a></nav>
<div class="cookie-notice">We use cookies on this site, so please agree to that before you read on.</div>
<div id="main"><h1>Head &amp; line</h1><p><b>First   part,<br>with more<p>Second &lt;part&gt; has enough words to count as text.</p>
<script>var t = "</p>";</script><form>Name <input></form></div><div class="sidebar">Other stories that you may like to read.</div>
<section id="comments"><p>A reader says something rather long about this article here.</p></section><footer>&copy; us</footer>"""


def test_main_text_leaves_out_everything_around_it():
    assert html_text.main_text(PAGE) == "Head & line\nFirst part, with more\nSecond <part> has enough words to count as text."
    assert [html_text.main_text(p) for p in (None, "", "<p>", "plain")] == ["", "", "", "plain"]


ARTICLE = "".join(f"<p>Paragraph {i} of the article has quite a few words to read.</p>" for i in range(6))
SIDE = '<div class="sidebar"><p>Other stories that you may like to read next.</p></div>'


@pytest.mark.parametrize("page", [
    f'<div class="site has-sidebar"><div>{ARTICLE}</div>{SIDE}</div>',
    f'<p>Our motto</p><div class="layout no-comments"><div>{ARTICLE}</div>{SIDE}</div>',
    f'<div class="layout comments-open"><div>{ARTICLE}</div>{SIDE}</div>',
    f'<form action="/"><div class="page sidebar-left"><div>{ARTICLE}</div>{SIDE}</div></form>',
    f'<p class="notice">We moved.{ARTICLE}{SIDE}',
    f'<ul class="menu"><li class="share">Tell others</ul><div>{ARTICLE}</div>{SIDE}',
    f'<div><aside>Note</div><div>{ARTICLE}</div>{SIDE}',
    f'<head><meta charset="utf-8"><body><div>{ARTICLE}</div>{SIDE}',
    f'<div>{ARTICLE}</div><div id="comments">{"<p>Readers often write far more than the author did.</p>" * 60}</div>',
    f'<article><h1>Short</h1></article>{SIDE}',
])
def test_side_parts_are_left_out_unless_they_hold_the_article(page):
    text = html_text.main_text(page)
    assert text == "Short" or [line for line in text.split("\n") if line != "Our motto"] == ARTICLE[3:-4].split("</p><p>")


@pytest.mark.parametrize("declaration", [
    "<![ x", "<![foo[ x ]]>", "<![endif]-->", "<!DOCTYPE html [ <!ENTITY a 'b'> ]>", "<![CDATA[ a > b ]]>", "<!", "<!>", "<!-- a > b -->"])
def test_declarations_are_no_text(declaration):
    text = "Some words of an article. " * 9
    assert html_text.main_text(f"<div><p>{text}</p></div> {declaration}") == text.strip()
    if declaration.endswith(">"):
        assert html_text.main_text(f"{declaration}<div><p>{text}</p></div>") == text.strip()


@pytest.mark.parametrize("tags", ["<b>", "</i>", "<b></i>", "<div>", "<li><b></li>"])
def test_unmatched_tags_take_linear_time(tags):
    start = time.process_time()
    assert html_text.main_text("<ul><li><ol>" + tags * 100_000 + "<p>" + "Some words of an article. " * 9) != ""
    assert time.process_time() - start < 30


def test_bare_text_beside_the_densest_element_is_kept():
    bare = "This paragraph stands directly in the page, with <i>only</i> line breaks around it.<br><br>"
    page = f'{bare}<a href="/">Home</a><div>{ARTICLE}</div>{bare}<div><a href="/2">Next</a></div>By me<hr>'
    lines = html_text.main_text(page).split("\n")
    plain = "This paragraph stands directly in the page, with only line breaks around it."
    assert lines == [f"{plain} Home", *ARTICLE[3:-4].split("</p><p>"), plain]


def test_arc_files_become_warc_files(spark, scratch):
    payloads = [b"same", b"caf\xe9 \x00\xff", b"", b"same", b"same"]
    blocks = [b"HTTP/1.0 200 OK\r\nX-N: %d\r\n\r\n" % i + p for i, p in enumerate(payloads)]
    os.makedirs(f"{scratch}/arc")
    for version, middle in ((1, ""), (2, "200 - - 0 f.arc ")):
        about = f"{version} 0 Test\nnames of the fields\n"
        data = f"filedesc://f.arc 0.0.0.0 20010101000000 text/plain {middle}{len(about)}\n{about}\n".encode()
        for i, block in enumerate(blocks[:2] if version == 1 else blocks[2:]):
            head = f"http://x.test/{i} 192.0.2.1 200101010000{version}{i} text/html {middle}{len(block)}\n"
            data += head.encode() + block + b"\n"
        with gzip.open(f"{scratch}/arc/v{version}.arc.gz", "wb") as out:
            out.write(data)
    archives.convert(spark, f"{scratch}/arc", f"{scratch}/warc")
    found = {int(re.search(r"X-N: (\d)", r["http_headers"])[1]): r for r in archives.read_warc(spark, f"{scratch}/warc").collect()}
    assert [(found[i]["payload_bytes"], found[i]["payload_digest"]) for i in range(5)] == [
        (len(p), archives.sha1_name(p)) for p in payloads]
    assert [found[i]["record_type"] for i in range(5)] == ["revisit", "response", "response", "revisit", "response"]
    assert found[0]["refers_to"] == found[3]["refers_to"] == found[4]["record_id"]


def test_damaged_archives_keep_their_readable_records():
    about = "1 0 Test\n"
    blocks = [b"HTTP/1.0 200 OK\r\n\r\n" + random.Random(i).randbytes(60_000) for i in range(3)]
    records = [f"http://x.test/{i} 192.0.2.1 20010101000000 text/html {len(b)}\n".encode() + b + b"\n" for i, b in enumerate(blocks)]
    whole = f"filedesc://f.arc 0.0.0.0 20010101000000 text/plain {len(about)}\n{about}\n".encode() + b"".join(records)

    def found(content):
        return [(r[2][-1], r[6], r[9]) for r in archives.arc_records(content, "f.arc")]

    complete = [(str(i), False, 60_000) for i in range(3)]
    assert found(whole) == found(gzip.compress(whole)) == found(b"".join(map(gzip.compress, [whole[:99], whole[99:]]))) == complete
    broken = found(gzip.compress(whole)[:150_000])
    assert broken[:2] == complete[:2] and broken[2][:2] == ("2", True) and 0 < broken[2][2] < 60_000
    assert found(whole.replace(b"1 0 Test", b"7 0 Test")) == complete
    assert found(whole.replace(b"text/plain 9", b"text/plain ?")) == complete
    assert found(records[0] + b"http://x.test/1 192.0.2.1 20010101000000 text/html " + b"9" * 30 + b"\nrest") == [complete[0], ("1", True, 4)]
    warc = b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <a>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    damaged = warc.replace(b"Content-Length: 3", b"Content-Length: x") + warc + warc.replace(b"WARC-Type", b"Type") + gzip.compress(warc)
    assert [(r[0], r[6]) for r in archives.warc_records(damaged)] == [("a", 3)]


def test_plain_archives_in_subfolders_are_read(spark, scratch):
    for name, opened in (("a.arc.gz", gzip.open), ("2001/b.arc", open), ("2001/05/c.ARC", open)):
        os.makedirs(os.path.dirname(f"{scratch}/arc/{name}"), exist_ok=True)
        with opened(f"{scratch}/arc/{name}", "wb") as out:
            out.write(b"http://x.test/%s 192.0.2.1 20010101000000 text/plain 4\ntext\n" % name.encode())
    archives.convert(spark, f"{scratch}/arc", f"{scratch}/warc/all")
    os.makedirs(f"{scratch}/warc/plain")
    with open(f"{scratch}/warc/plain/d.warc", "wb") as out:
        out.write(b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:1>\r\nWARC-Date: 2001-01-01T00:00:00Z\r\n"
                  b"WARC-Target-URI: http://x.test/d.warc\r\nContent-Length: 4\r\n\r\ntext\r\n\r\n")
    found = sorted(r["uri"].partition("test/")[2] for r in archives.read_warc(spark, f"{scratch}/warc").collect())
    assert found == ["2001/05/c.ARC", "2001/b.arc", "a.arc.gz", "d.warc"]


def test_swapped_identity_terms_keep_the_score(spark):
    r = random.Random(0)
    data = [(" ".join(r.choices("the a of and women men went home today".split(), k=8)) + (" idiot" if i % 4 == 0 else ""), int(i % 4 == 0))
            for i in range(400)]
    data += [("women are here", 1)] * 15 + [("men are here", 0)] * 15 + [(None, 0), ("unlabelled", None)]
    weights, base = toxicity.fit(spark.createDataFrame(data, "text string, label int"), "text", "label")
    score = toxicity.scorer(weights, base)
    texts = spark.createDataFrame([("women went home",), ("men went home",), ("what an idiot",), (None,)], "text string")
    women, men, insult, empty = (x[0] for x in texts.select(score(F.col("text"))).collect())
    assert abs(women - men) < 0.1 and insult > 0.5 > max(women, men, empty)


def test_language_falls_back_to_word_parts(spark):
    texts = [("the thing was there and then", "en"), ("der hund und die katze schlafen", "de"), (None, "en"), ("x", None)] * 5
    model = language.fit(spark.createDataFrame(texts, "text string, lang string"), "text", "lang")
    docs = spark.createDataFrame([("thething there",), ("schlafende hunde",), ("12 %%",), (None,)], "text string")
    assert [r["lang_pred"] for r in language.predict(docs, "text", model).collect()] == ["en", "de", "und", "und"]


def test_numerals_are_no_letters(spark):
    learned = rows(spark, ["the house", "das haus"], source=lambda i: ["en", "de"][i])
    model = language.fit(learned, "text", "source")
    texts = ["½", "² ①", "Ⅷ", "12 --", None, "½ haus"]
    found = language.predict(rows(spark, texts), "text", model).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in found] == ["und"] * 5 + ["de"]


def test_rare_languages_keep_their_rows(spark):
    docs = spark.range(5000).withColumn("lang", F.when(F.col("id") % 1000 == 0, "rare").otherwise("common"))
    kept = {r["lang"]: r["count"] for r in bounded_by(docs, "id", "lang", 400).groupBy("lang").count().collect()}
    assert kept["rare"] == 5 and 100 < kept["common"] < 300


def test_held_out_accuracy(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    guessed = queries.document_languages(spark, sf01).where("held_out").join(docs, "doc_id")
    assert guessed.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    scored = queries.toxicity_scores(spark, sf01).where("held_out").join(spark.read.parquet(f"{sf01}/labels.parquet"), "doc_id")
    assert scored.agg(F.avg((F.col("toxic") == F.col("predicted")).cast("int"))).first()[0] > 0.9


def test_empty_tables(spark):
    empty = rows(spark, [])
    assert near_duplicates.near_duplicates(empty).count() == 0
    assert repeats.without_repeats(empty).count() == 0
    assert packing.pack(empty).count() == 0
    assert mixing.repeated(empty, "doc_id", "text", "source").count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_search.nearest(vectors, vectors).count() == 0
    assert toxicity.fit(empty.withColumn("label", F.lit(1)), "text", "label") == ({}, 0.0)
    assert language.predict(empty, "text", language.fit(empty, "text", "source")).count() == 0


def test_long_repeats_match_brute_force(spark, odd):
    """Every 400-byte window of the given documents, counted one by one."""
    found = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"]) for r in queries.unrepeated_documents(spark, odd).collect()}
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    windows = Counter(hash(data[i:i + 400]) for data in texts.values() for i in range(len(data) - 399))
    for doc, data in texts.items():
        covered = np.zeros(len(data) + 1, int)
        for i in range(len(data) - 399):
            if windows[hash(data[i:i + 400])] > 1:
                covered[i] += 1
                covered[i + 400] -= 1
        gone = np.cumsum(covered)[:len(data)] > 0
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        assert found[doc] == (len(data), int(gone.sum()), spans)
