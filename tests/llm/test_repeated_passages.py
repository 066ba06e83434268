"""Repeated passages against a direct search over all windows."""

from __future__ import annotations

import random

import pytest

from marketlake.llm.repeated_passages import remove_repeated_passages

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def removed_directly(rows, window):
    order = sorted((-(2**63) if r[0] is None else r[0], i) for i, r in enumerate(rows))
    seen, kept = set(), {}
    for _, i in order:
        words = (rows[i][1] or "").encode().split()
        gone = set()
        for at in range(len(words) - window + 1):
            path = tuple(words[at : at + window])
            if path in seen:
                gone.update(range(at, at + window))
            seen.add(path)
        kept[i] = b" ".join(w for at, w in enumerate(words) if at not in gone).decode()
    return kept


def made_up_documents(seed):
    """Invented word salad with shared passages, copies, loops, odd white space and odd characters."""
    rng = random.Random(seed)
    words = ["a", "b", "c", "dé", "e\x01", " f", "G", "h" * 300] + [f"w{i}" for i in range(300)]
    text = lambda n: rng.choices(words, k=n)
    shared = [text(rng.randint(15, 60)) for _ in range(6)]
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "one"), (4, " ".join(["loop"] * 90)), (5, " ".join(["a", "b"] * 40))]
    for i in range(6, 90):
        parts = text(rng.randint(0, 50))
        for _ in range(rng.randint(0, 3)):
            parts = parts + rng.choice(shared)[rng.randint(0, 9) :] + text(rng.randint(0, 30))
        rows.append((i, rng.choice([" ", "\n", " \t "]).join(parts)))
    rows += [(200 + i, rows[rng.randint(6, 80)][1]) for i in range(20)] + [(None, rows[10][1])]
    rows.append((900, " ".join(text(40_000))))
    rng.shuffle(rows)
    return [(i, t, "xx", None, None) for i, t in rows]


@pytest.mark.parametrize("window", [20, 7])
def test_equals_direct_search(spark, window):
    rows = made_up_documents(window)
    got = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(7), window).collect()
    want = removed_directly(rows, window)
    assert sorted((r.doc_id or -1, r.kept_text) for r in got) == sorted((rows[i][0] or -1, t) for i, t in want.items())
    assert all(r.n_words - r.n_removed == len(r.kept_text.encode().split()) for r in got)


def test_empty_table_and_repeated_rows(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(7, text, None, None, None)] * 2 + [(8, text, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as n_words", "'x' as row_key")
    got = sorted((r.doc_id, r.n_removed, r.row_key) for r in remove_repeated_passages(docs).collect())
    assert got == [(7, 0, "x"), (7, 0, "x"), (8, 30, "x")]
