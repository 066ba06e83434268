"""Training-data jobs and pipeline stages over a small data folder. All texts, labels and vectors are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from marketlake.llm import queries
from marketlake.sources.tables import table_path
from tests.llm.test_repeated_passages import removed_directly

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
SUBJECTS = ["The baker", "A tall sailor", "My neighbour", "The old clock", "Our teacher", "A quiet river"]
VERBS = ["carried", "remembered", "painted", "followed", "measured", "forgot"]
OBJECTS = ["the wooden bridge", "a letter from home", "two small lamps", "the last train", "an open window", "the garden wall"]
SHARED = " ".join(f"shared{i}" for i in range(30))


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def documents():
    """Prose (even ids) and junk (odd ids), a repeated passage, an exact copy, and rows without text."""
    rng = random.Random(8)
    rows = []
    for i in range(160):
        if i % 2:
            text = " ".join(rng.choice(["$$$", "CLICK", "!!!", "win", "000", "@@"]) + str(rng.randrange(10**6)) for _ in range(rng.randint(20, 60)))
        else:
            text = " ".join(f"{rng.choice(SUBJECTS)} {rng.choice(VERBS)} {rng.choice(OBJECTS)} on day {rng.randrange(10**4)}." for _ in range(rng.randint(5, 12)))
        rows.append((i, text))
    rows += [(200, rows[0][1] + " " + SHARED), (202, SHARED + "\n" + rows[2][1] + "  end"), (204, rows[4][1]), (205, None), (207, "")]
    return [(i, text, "xx", ["a", "b", None][i % 3], None if text is None else len(text)) for i, text in rows]


def write_tables(spark, folder, flipped=lambda i: False):
    spark.createDataFrame(documents(), DOCS).repartition(3).write.parquet(table_path(folder, "documents"))
    labels = [(i, int((i % 2 == 0) != flipped(i)), 0) for i in range(160)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(table_path(folder, "labels"))
    return folder


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("documents")))


def test_passage_removal(spark, data_dir):
    rows = documents()
    kept = removed_directly(rows, 20)
    got = {r.doc_id: (r.n_words - r.n_removed, r.kept_sha256) for r in queries.passage_removal(spark, data_dir).collect()}
    assert got == {rows[i][0]: (len(text.split()), sha(text)) for i, text in kept.items()}


def test_token_round_trip(spark, data_dir):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
    tokenizer.no_padding()
    tokenizer.no_truncation()
    want = {}
    for doc_id, text, *_ in documents():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        want[doc_id] = (len(ids), sha(" ".join(map(str, ids))), sha(tokenizer.decode(ids, skip_special_tokens=False)))
    got = {r[0]: tuple(r[1:4]) for r in queries.token_round_trip(spark, data_dir).collect()}
    assert got == want


def test_quality_scores_never_use_held_out_labels(spark, data_dir, tmp_path_factory):
    flipped = write_tables(spark, str(tmp_path_factory.mktemp("flipped")), flipped=held_out)
    first, second = (sorted(map(tuple, queries.quality_scores(spark, d).collect())) for d in (data_dir, flipped))
    assert first == second
    assert [r[0] for r in first] == [r[0] for r in documents()]
    assert all(held == held_out(i) and 0 <= score <= 1 and predicted == (score >= 0.3) for i, held, score, predicted in first)
    judged = [predicted == (i % 2 == 0) for i, held, _, predicted in first if held and i < 160]
    assert sum(judged) / len(judged) > 0.9


def test_good_documents_stay(spark, data_dir):
    docs = spark.createDataFrame(documents(), DOCS).selectExpr("*", "'kept' as score")
    got = corpus_pipeline.keep_good_quality(spark, docs, data_dir)
    assert got.columns == docs.columns
    rows = got.where("doc_id < 160").collect()
    assert {r.score for r in rows} == {"kept"}
    assert len({r.doc_id for r in rows if r.doc_id % 2 == 0}) > 72
    assert len({r.doc_id for r in rows if r.doc_id % 2}) < 8


def test_cut_passages_leave_other_texts_as_they_are(spark, data_dir):
    docs = spark.createDataFrame(documents(), DOCS).selectExpr("*", "'kept' as n_words", "1 as kept_text")
    got = {r.doc_id: r for r in corpus_pipeline.cut_repeated_passages(spark, docs, data_dir).collect()}
    texts = {i: text for i, text, *_ in documents()}
    assert got[200].text == SHARED and got[200].n_chars == len(SHARED)
    assert got[202].text == "end"
    assert {(r.n_words, r.kept_text) for r in got.values()} == {("kept", 1)}
    assert texts.keys() - got.keys() == {204}
    assert {i for i, r in got.items() if r.text != texts[i]} == {200, 202}


def test_mix_repeats_and_cuts_documents(spark, data_dir):
    docs = [(1, "a b  c", None, "x", 6), (2, "d e", None, "x", 3), (3, " ".join(["w"] * 45), None, "y", 89), (4, None, None, "y", None)]
    table = spark.createDataFrame(docs, DOCS).selectExpr("*", "'kept' as size", "'kept' as part")
    got = corpus_pipeline.mix_to_weights(spark, table, data_dir).collect()
    assert {(r.size, r.part) for r in got} == {("kept", "kept")}
    # x weighs 5 of 7 but stops at 3 times its 5 words; y takes the other 35 of the 50.
    assert sorted(r.text for r in got if r.source == "x") == ["a b  c"] * 3 + ["d e"] * 3
    assert [(r.doc_id, r.text.split(), r.n_chars) for r in got if r.source == "y"] == [(3, ["w"] * 35, 69)]


def test_whole_pipeline(spark, data_dir):
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, data_dir).collect()}
    assert got and all(len(r.token_ids) == r.n_tokens > 0 for r in got.values())
    assert 204 not in got
    assert sum(i % 2 for i in got) <= len(got) / 10


def test_nearest_vectors_asks_for_every_fiftieth(spark, tmp_path):
    rng = random.Random(2)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(4)]) for i in range(120)] + [(150, None), (200, [None] * 4)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    table.write.parquet(table_path(str(tmp_path), "embeddings"))
    whole = {i: [int(256 * x // 1) for x in v] for i, v in rows[:120]}
    want = []
    for q in (0, 50, 100):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        want += [(q, n, i, -score) for n, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, queries.nearest_vectors(spark, str(tmp_path)).collect())) == want
