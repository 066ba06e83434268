"""Benchmark items found in documents, against a comparison of all windows. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from marketlake.llm.decontamination import mark_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
FOLD = {c: c + 32 for c in range(65, 91)}


def words(text):
    return WORD.findall((text or "").translate(FOLD))


def marks_directly(docs, items, window):
    windows = {}
    for item_id, text in items:
        own = words(text)
        length = min(window, len(own))
        for i in range(len(own) - length + 1 if own else 0):
            windows.setdefault(tuple(own[i : i + length]), set()).add("" if item_id is None else str(item_id))
    rows = []
    for doc_id, text in docs:
        own, hit, found = words(text), set(), set()
        for length in {len(w) for w in windows}:
            for i in range(len(own) - length + 1):
                ids = windows.get(tuple(own[i : i + length]), set())
                found |= ids
                hit |= set(range(i, i + length)) if ids else set()
        rows.append((str(doc_id), len(own), len(hit), sorted(found), bool(hit)))
    return sorted(rows)


def marks(spark, docs, items, **options):
    docs = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    found = mark_contaminated(docs, spark.createDataFrame(items, "item_id long, text string"), **options).collect()
    return sorted((str(r.doc_id), r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in found)


def made_up_texts():
    rng = random.Random(11)
    vocabulary = ["the", "of", "The", "é", "É", "x1"] + [f"w{i}" for i in range(60)]
    items = [(i, ", ".join(rng.choices(vocabulary, k=rng.choice([1, 2, 3, 9, 10, 11, 40])))) for i in range(25)]
    items += [(None, items[3][1]), (77, items[4][1]), (78, ""), (79, None), (80, "?!"), (81, "of of of of of of of of of of of of")]
    docs = [(None, None), (1000, ""), (1001, "..."), (1002, "of " * 30)]
    for i in range(60):
        parts = [rng.choices(vocabulary, k=rng.choice([0, 5, 200]))]
        for _ in range(rng.randint(0, 3)):
            own = words(rng.choice(items)[1])
            at = rng.randint(0, len(own))
            parts += [own[at : at + rng.randint(5, 30)], rng.choices(vocabulary, k=3)]
        docs.append((i, rng.choice([" ", "-", "\n"]).join(w for part in parts for w in part)))
    return docs + [docs[5], (5, "another text with the same id"), (6, docs[9][1])], items


@pytest.mark.parametrize("options", [{}, {"window_words": 4}, {"block_rows": 7}])
def test_equals_all_windows(spark, options):
    docs, items = made_up_texts()
    assert marks(spark, docs, items, **options) == marks_directly(docs, items, options.get("window_words", 10))


def test_empty_tables(spark):
    docs, items = made_up_texts()
    assert marks(spark, [], items) == []
    assert marks(spark, docs, []) == marks_directly(docs, [], 10)


def test_long_text_and_clashing_names(spark):
    passage = " ".join(f"q{i}" for i in range(12))
    text = "common words " * 100_000 + passage
    docs = spark.createDataFrame([(1, text, 5, "kept")], "doc_id long, text string, hits long, words string").selectExpr("*", "7 AS n_hit", "8 AS shingle", "9 AS item_id")
    row = mark_contaminated(docs, spark.createDataFrame([(3, passage)], "item_id long, text string")).first()
    assert (row.n_words, row.n_hit, row.item_ids) == (200_012, 12, ["3"])
    assert (row.hits, row.words, row.shingle, row.item_id) == (5, "kept", 8, 9)


def test_plan_runs_without_python(spark):
    docs, items = made_up_texts()
    frame = mark_contaminated(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    plan = frame._jdf.queryExecution().executedPlan().toString()
    assert "InArrow" not in plan and "Python" not in plan
