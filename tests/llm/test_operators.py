"""Training-data operators against direct computations on small tables built here. All texts and dialogues are made up for the tests."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_one_of_near_duplicates

from marketlake.llm import bpe, quality_gam, topk_search
from marketlake.llm.chat_perspectives import rotate_perspectives
from marketlake.llm.components import connected_components
from marketlake.llm.embedding_dedup import MIN_COSINE, buckets, near_duplicate_vectors
from marketlake.llm.html_content import extract_main_text, main_text
from marketlake.llm.mixing import mix_sources
from marketlake.llm.queries import tokenizer_description
from marketlake.llm.warc_derivatives import derive_records, digest, links, responses_from_pages

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_components(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(40)] + [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(150)] + [(5, 5), (41, 3)]
    root = {x: x for link in links for x in link}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: c for n, c in root.items() if any(n in link and link[0] != link[1] for link in links)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 16))
    rows = [(i, [float(np.float32(x)) for x in centres[i % 12] + rng.normal(size=16) * 0.25], i % 2 if i % 7 else None) for i in range(240)]
    rows += [(1000 + i, rows[3][1], rows[3][2]) for i in range(30)] + [(3, rows[3][1], rows[3][2])]
    rows += [(2000, None, 1), (2001, [0.0] * 16, 1), (2002, [math.nan] * 16, 1), (2003, [None] * 16, 1), (2004, [], 1), (2005, [1e-300] * 16, 1), (2006, [1e300] * 16, 1), (None, [1.0] * 16, 1)]
    known = [(i, np.array(v) / max(map(abs, v)), label) for i, v, label in rows if i is not None and label is not None and v and None not in v and any(v) and not any(map(math.isnan, v))]
    links = {i: 0 for i, *_ in known}
    root = {i: i for i in links}
    total, pairs = [0] * len(known), []
    for a, (i, v, x) in enumerate(known):
        for b, (j, w, y) in enumerate(known[:a]):
            if x == y and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.93:
                total[a] += 1
                total[b] += 1
                pairs.append((i, j))
    for _ in range(20):
        for i, j in pairs:
            root[i] = root[j] = min(root[i], root[j])
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(4)
    got = near_duplicate_vectors(table).collect()
    assert len(got) == len(rows)
    want = sorted((i, n, root[i]) for (i, *_), n in zip(known, total))
    rest = [(r.vec_id, r.n_links, r.component_id) for r in got if r.vec_id not in root]
    assert all(n == 0 and c == i for i, n, c in rest)
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got if r.vec_id in root and r.n_links) == [w for w in want if w[1]]
    assert all(r.kept == (r.vec_id == r.component_id) for r in got if r.vec_id is not None)
    assert near_duplicate_vectors(table.limit(0)).count() == 0
    # Stored as single precision, the same values give the same links.
    single = table.where("vec_id < 2000").selectExpr("vec_id", "cast(embedding AS array<float>) AS embedding", "label")
    assert sorted(near_duplicate_vectors(single).collect()) == sorted(r for r in got if r.vec_id is not None and r.vec_id < 2000)


def test_vectors_at_the_least_cosine_share_a_bucket():
    rng = np.random.default_rng(4)
    one, off = rng.normal(size=(2, 20_000, 64))
    one /= np.linalg.norm(one, axis=1)[:, None]
    off -= (one * off).sum(axis=1)[:, None] * one
    off /= np.linalg.norm(off, axis=1)[:, None]
    here, there = buckets(one), buckets(MIN_COSINE * one + math.sqrt(1 - MIN_COSINE**2) * off)
    shared = (here[:, :, :, None] == there[:, :, None, :]).any(axis=(1, 2, 3))
    assert shared.mean() >= 0.9995


def test_near_duplicates_are_told_apart_by_id_and_text(spark):
    a, b, c, d = (" ".join(f"{name}{i}" for i in range(60)) for name in "abcd")
    rows = [(1, a), (1, b), (1, b), (2, a + " end"), (3, b + " end"), (None, c), (None, c + " end"), (None, d), (4, d + " end"), (5, None), (6, "")]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in rows], DOCS)
    got = [(r.doc_id, r.text) for r in keep_one_of_near_duplicates(spark, docs.repartition(3), "").collect()]
    without_id = [t for i, t in got if i is None]
    assert len(without_id) == 1 and without_id[0] in (c, c + " end")
    assert sorted((i, t or "") for i, t in got if i is not None) == [(1, a), (1, b), (4, d + " end"), (5, ""), (6, "")]


def test_mixing(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(["w"] * rng.randint(0, 60)), None, rng.choice(["big"] * 6 + ["a", "é", None, "tiny"]), None) for i in range(400)]
    rows += [rows[0]] * 3 + [(500, None, None, "empty", None), (501, "x y\tz", None, "one", None)]
    docs = spark.createDataFrame(rows, DOCS).selectExpr("*", "'x' as target")
    got = mix_sources(docs.repartition(5)).collect()
    assert sorted(map(str, got)) == sorted(map(str, mix_sources(docs).collect()))
    sizes = {}
    for r in got:
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        assert r["size"] == len((r.text or "").encode().split()) and 0 <= r.taken <= 3 * r["size"]
    names = sorted((s for s in sizes if s is not None), key=str.encode) + [None]
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    targets, left, open_sources = {}, float(sum(sizes.values())), set(names)
    while open_sources:
        level = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if level * weights[s] > 3 * sizes[s]}
        for s in full or open_sources:
            targets[s] = 3.0 * sizes[s] if full else level * weights[s]
        left -= sum(targets[s] for s in full)
        open_sources -= full or open_sources
    for s in names:
        own = [r for r in got if r.source == s]
        assert all(r.target == pytest.approx(targets[s]) and r.source_size == sizes[s] for r in own)
        assert abs(sum(r.taken for r in own) - targets[s]) < 5
    assert mix_sources(docs.limit(0)).count() == 0


def test_top_k(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "BLOCK_VECTORS", 50)
    monkeypatch.setattr(topk_search, "BLOCK_QUERIES", 4)
    rng = random.Random(4)
    rows = [(i, [rng.randint(-3, 3) / 256 + 0.001 for _ in range(5)]) for i in range(300)] + [(50, None), (700, [math.inf] * 5), (701, [None] * 5)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").where(topk_search.usable("embedding"))
    vectors = table.select("vec_id", topk_search.quantized("embedding", 256).alias("vector"))
    whole = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v in rows[:300]}
    want = []
    for q in range(0, 300, 50):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        want += [(q, n, i, -s) for n, (s, i) in enumerate(scores[:5], 1)]
    assert sorted(map(tuple, topk_search.top_k(vectors.where("vec_id % 50 = 0"), vectors).collect())) == want
    repeated = vectors.union(vectors.where("vec_id % 3 = 0")).union(vectors.where("vec_id % 4 = 0")).repartition(3)
    assert sorted(map(tuple, topk_search.top_k(repeated.where("vec_id % 50 = 0"), repeated).collect())) == want
    few = spark.createDataFrame([(i, [s]) for i, s in [(1, 10), (1, 10), (2, 9), (3, 8), (4, 7), (4, 6)]], "vec_id long, vector array<long>")
    found = topk_search.top_k(spark.createDataFrame([(0, [1])], few.schema), few).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(1, 10), (2, 9), (3, 8), (4, 7), (4, 6)]
    assert len(topk_search.top_k(vectors.where("vec_id = 0"), vectors.where("vec_id < 3")).collect()) == 2
    assert topk_search.top_k(vectors.limit(0), vectors).count() == 0


def test_top_k_tiles_stay_close_to_the_size_of_the_vectors(spark, monkeypatch):
    sent, pair = [], topk_search._tile_rows

    def measured(*args):
        tiles = pair(*args)
        sent.append(tiles.select(F.sum(F.length(F.to_json(F.struct("query", "candidate"))))).first()[0])
        return tiles

    monkeypatch.setattr(topk_search, "_tile_rows", measured)
    vector = F.transform(F.sequence(F.lit(1), F.lit(16)), lambda i: F.pmod(F.xxhash64("id", i), F.lit(200)) - 100)
    vectors = spark.range(12_000).select(F.col("id").alias("vec_id"), vector.alias("vector"))
    found = topk_search.top_k(vectors.where("vec_id % 4 = 0"), vectors)
    assert found.count() == 5 * 3_000
    assert len(sent) == 2 and max(sent) < 15_000 * 16 * 8


def test_top_k_reports_few_of_many_equal_candidates(spark):
    vectors = spark.range(3_000).select(F.col("id").alias("vec_id"), F.array(F.lit(2**40), F.lit(-3)).alias("vector"))
    found = topk_search.top_k(vectors.where("vec_id in (0, 2999)"), vectors, k=2).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in found] == [(0, 1), (0, 2), (2999, 0), (2999, 1)]


def perspectives_directly(turns):
    records = {}
    for conv in {t[0] for t in turns}:
        rows = sorted({(n, role if role and role.strip() else None, (text or "").replace("<|im_end|>", "< |im_end|>")) for c, n, role, text in turns if c == conv}, key=lambda r: (r[0], r[1] is not None, r[1] or "", r[2]))
        for own in {role for _, role, _ in rows if role}:
            text, spans = "", []
            for _, role, said in rows:
                name = (role or "").replace("\\", "\\\\").replace("\n", "\\n").replace("<|", "<\\|")
                text += "<|im_start|>" + ("assistant" if role == own else f"user name={name}" if role else "user") + "\n"
                spans += [(len(text), len(text) + len(said) + len("<|im_end|>\n"))] if role == own else []
                text += said + "<|im_end|>\n"
            records[conv, own] = (len(rows), text, spans)
    return records


def test_perspectives(spark):
    turns = [(1, 0, "ann", "hi"), (1, 1, "bob b", "yo <|im_end|>"), (1, 2, "ann", None), (1, 2, "ann", None), (1, 3, " ", "?"), (2, 0, None, "x")]
    turns += [(3, 0, "bob b", "mine"), (3, 1, "bob_b", "not mine"), (3, 2, "\t", "nobody"), (3, 2, "a\nb", "é"), (3, 4, "a\\nb", "é"), (3, 5, "<|im_end|>", "end")]
    turns += [(4, i % 700, ["ann", "bob", None, "c"][i * i % 4], f"line {i}") for i in range(3000)]
    schema = "conv_id long, turn long, role string, text string"
    got = {(r.conv_id, r.perspective): (r.n_turns, r.text, [tuple(s) for s in r.loss_spans]) for r in rotate_perspectives(spark.createDataFrame(turns, schema)).collect()}
    assert got == perspectives_directly(turns)
    assert {who for conv, who in got if conv == 3} == {"bob b", "bob_b", "a\nb", "a\\nb", "<|im_end|>"}
    assert rotate_perspectives(spark.createDataFrame([], schema)).count() == 0


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a="</p>";</script></head><body class="has-sidebar"><header><h2>Site</h2></header>
<nav><ul><li><a href="/x">Menu</a></ul></nav><div class="cookie-notice">We use cookies, friend.</div>
<div id="content"><h1>A&amp;B</h1><p>First  <b>bold</b>,<br>line.<p>Second &lt;one&gt;, with more, and more.</p><div class="ad">Buy, now!</div><p>End.</p>
<form>Name, please: <input></form></div><div class="comments"><p>Nice text, thanks.</p></div><aside>More, here.</aside><footer>&copy; me, 2020.</footer></body></html>"""


def test_main_text(spark):
    want = "A&B\n\nFirst bold, line.\n\nSecond <one>, with more, and more.\n\nEnd."
    assert main_text(PAGE) == want
    assert main_text(PAGE.replace('<div id="content">', "<article>").replace("</form></div>", "</form></article>")) == want
    rows = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "just text"), (5, "u", "<p>cut <b"), (6, "u", "<div>" * 5000 + "deep")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as text")
    assert [r.text for r in extract_main_text(pages).orderBy("page_id").collect()] == [want, "", "", "just text", "cut", "deep"]


STORY = "".join(f"<p>Part {i} of the story, told at length, with commas, and a calm end. It goes on for a while, as stories do.</p>" for i in range(6))
STORY_TEXT = STORY[3:-4].replace("</p><p>", "\n\n")
REPLIES = '<div id="comments"><ol>' + '<li><article class="comment-body"><p>I liked this, mostly. Thanks, and more of it.</p></article></li>' * 30 + "</ol></div>"


@pytest.mark.parametrize(
    "page",
    [
        f'<form id="aspnetForm"><div>{STORY}</div></form><footer>Us, 2020.</footer>',
        f'<div class="content-sidebar-wrap"><main>{STORY}</main></div><div class="sidebar"><p>{"Long, dull notes. " * 90}</p></div>',
        f'<article class="post category-social">{STORY}</article>{REPLIES}',
        f'<div class="search-page"><span class="share">Share, <span>please</span>.</span>{STORY}</div>',
        f"<html><head><title>T</title><body><div>{STORY}</div></body></html>",
    ],
)
def test_main_text_in_wrappers_named_like_menus(page):
    assert main_text(page) == STORY_TEXT


def test_main_text_beside_article_cards():
    cards = '<section>' + '<article><h3>Other news</h3><p>A short teaser, for another story.</p></article>' * 8 + "</section>"
    assert main_text(f"<div>{STORY}</div>{cards}") == STORY_TEXT
    assert main_text(f'<div class="search-page">{STORY}</div>{cards}') == STORY_TEXT
    assert main_text('<div class="ad">Buy this now, or later, or never, but do buy it.</div><article><p>Short, but ours.</p></article>') == "Short, but ours."
    assert main_text(f"<p>We are a small paper, since 1900.</p><article>{STORY}</article>") == STORY_TEXT


@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_main_text_keeps_headings_and_links_of_the_article(tag):
    links = '<ul><li><a href="/1">First source</a></li><li><a href="/2">Second source</a></li></ul>'
    menu = links.replace("source", "menu")
    whole = f"A title\n\n{STORY_TEXT}\n\nFirst source\n\nSecond source"
    for title in ("A title", '<a href="/a">A title</a>'):
        assert main_text(f"<div>{menu}</div><{tag}><h1>{title}</h1><div>{STORY}{links}</div></{tag}>") == whole
        assert main_text(f"<div>{menu}</div><{tag}><h1>{title}</h1>{STORY}<nav>{menu}</nav>{links}</{tag}>") == whole
    if tag != "div":
        assert main_text(f"<{tag}><h1>A title</h1><div>{STORY}</div><div>{links}</div></{tag}>") == whole


@pytest.mark.parametrize("part", ['<h2 id="search">Search</h2>', '<section id="navigation"><p>How ships find their way, and why.</p></section>', '<p class="widget">A widget is a small thing.</p>'])
def test_main_text_keeps_parts_named_after_their_topic(part):
    text = part[part.index(">", part.index("<p>") if "<p>" in part else 0) + 1 :].split("<")[0]
    beside = '<div class="ad">Buy, now!</div><section id="comments"><p>Nice, thanks.</p></section><div class="menu"><a href="/">Home</a></div>'
    assert main_text(f"<article>{STORY}{part}{STORY}{beside}</article>") == f"{STORY_TEXT}\n\n{text}\n\n{STORY_TEXT}"


def test_links_of_pages():
    page = '<img data-src="lazy.jpg" src="real.png"><a data-href="no" HREF=p>x</a><a title="a > b" href=\'q?a=1&amp;b=2\'><link rel=x href="/s.css"/><a name="none"><abbr href="z">'
    assert links(page, "http://a.example/d/e") == [
        "outlink: http://a.example/d/real.png img", "outlink: http://a.example/d/p a", "outlink: http://a.example/d/q?a=1&b=2 a", "outlink: http://a.example/s.css link"
    ]
    assert links('<a href="p"><base target="_top"><base href="/root/"><base href="/late/"><img src="#x"><a href="JavaScript:x()">', "http://a.example/d") == ["outlink: http://a.example/root/p a"]
    assert links("<a href='//[broken'>" + "<a " * 20_000, "http://a.example/") == ["outlink: //[broken a"]


def test_warc_records_of_no_pages_and_repeated_ones(spark):
    schema = "page_id long, url string, html string"
    assert derive_records(responses_from_pages(spark.createDataFrame([], schema))).count() == 0
    long_page = "<p>word</p>" * 200_000
    got = derive_records(responses_from_pages(spark.createDataFrame([(1, "u", long_page)] * 2, schema))).collect()
    assert len(got) == 4 and len({r.record_id for r in got}) == 2
    assert {r.content_length for r in got if r.warc_type == "conversion"} == {200_000 * 5 - 1}


def test_mixing_keeps_columns_with_clashing_names(spark):
    names = ["epochs", "rest", "cut_key", "cut_words", "mix_key", "key_range", "copies", "left", "words", "other_source"]
    docs = spark.createDataFrame([(i, "some words here", "xyz"[i % 3]) for i in range(30)], "doc_id long, text string, source string").selectExpr("*", *(f"'kept' AS {n}" for n in names))
    plain = {r.doc_id: r.taken for r in mix_sources(docs.select("doc_id", "text", "source")).collect()}
    got = mix_sources(docs).collect()
    assert {r.doc_id: r.taken for r in got} == plain and all(r[n] == "kept" for r in got for n in names)


def test_warc_records(spark):
    rows = [(1, "http://a.example/d/", PAGE), (2, None, None)]
    responses = responses_from_pages(spark.createDataFrame(rows, "page_id long, url string, html string"))
    source = {r.target_uri: r for r in responses.collect()}
    got = {(r.target_uri, r.warc_type): r for r in derive_records(responses).collect()}
    assert len(got) == 4
    text, meta = got["http://a.example/d/", "conversion"], got["http://a.example/d/", "metadata"]
    assert text.refers_to == meta.refers_to == source["http://a.example/d/"].record_id
    assert text.payload_digest == digest(PAGE.encode()) and text.source_headers == source["http://a.example/d/"].http_headers
    assert bytes(meta.block) == b"outlink: http://a.example/x a\r\n"
    head, block = bytes(text.record).split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    assert fields["WARC-Refers-To"] == text.refers_to and block == bytes(text.block) + b"\r\n\r\n" and int(fields["Content-Length"]) == len(text.block)
    assert "Second <one>" in bytes(text.block).decode() and "var a" not in bytes(text.block).decode()
    assert bytes(got["", "conversion"].block) == b""


def test_bpe_equals_tokenizers(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_description())
    rng = random.Random(6)
    letters = "abcXYZ'sdtlm éÉßΣσςİ́각½²٣１\x00\x1c\x85\xa0 😀👨‍👩\n\t-_%<|>"
    texts = [None, "", "  ", "The theory's THE 'Tis", "a<|endoftext|>B <|startoftext|>", "ab" * 9000, "%" * 5000]
    texts += ["".join(rng.choices(letters, k=rng.randint(0, 60))) for _ in range(500)]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], DOCS)
    encoded = bpe.encode_texts(docs, tokenizer_description()).orderBy("doc_id").collect()
    for text, row in zip(texts, encoded):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert row.token_ids == ids and row.decoded_text == tokenizer.decode(ids, skip_special_tokens=False)
    again = bpe.decode_ids(spark.createDataFrame(encoded, f"{DOCS}, token_ids array<int>, decoded_text string"), tokenizer_description()).orderBy("doc_id").collect()
    assert [r.decoded_text for r in again] == [r.decoded_text for r in encoded]
    assert bpe.encode_texts(docs.limit(0), tokenizer_description()).count() == 0


def test_transducer_holds_exactly_its_words():
    entries = {w.encode(): [n, n + 1][: n % 3] for n, w in enumerate(["a", "ab", "abc", "b", "bc", "xbc", "é", "zab"])}
    built = bpe.Transducer(bpe.Transducer.build(entries).values())
    assert [list(memoryview(ids).cast("i")) for ids in built.find(list(entries))] == list(entries.values())
    assert built.find([b"", b"x", b"abcd", b"za"]) == [None] * 4 and built.find([]) == []
    assert bpe.Transducer(bpe.Transducer.build({}).values()).find([b"a", b""]) == [None, None]


def test_quality_model_learns_an_interaction():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(4000, 4))
    labels = ((features[:, 0] > 0) ^ (features[:, 1] > 0.3)).astype(float)
    model = quality_gam.fit(features[:3000], labels[:3000], turns=20, pair_turns=200, pairs=2)
    assert ((model.score(features[3000:]) > 0.5) == labels[3000:]).mean() > 0.9


def test_quality_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    model = quality_gam.train_quality_model(docs, labels.where("doc_id % 5 != 0"))
    held_out = quality_gam.score_quality(docs, model).join(labels, "doc_id").where("doc_id % 5 = 0")
    right, total = held_out.selectExpr("sum(int(predicted = quality))", "count(*)").first()
    assert right / total > 0.97
    odd = spark.createDataFrame([(1, None, None, None, None), (2, "", None, None, None), (3, "\x00 \n", None, None, None)], DOCS)
    assert all(0 <= r.score <= 1 for r in quality_gam.score_quality(odd, model).collect())
    assert len(quality_gam.text_features(pa.array(["a b"], pa.large_string()))[0]) == len(quality_gam.FEATURES)
    assert quality_gam.train_quality_model(odd, labels.limit(0)).score(np.zeros((1, 19))) == 0.5
