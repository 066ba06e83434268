"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from marketlake.llm import shingle_join
from marketlake.llm.shingle_join import near_duplicate_groups

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def shingles(text):
    words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in (w.decode() for w in (text or "").encode().split())]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups_directly(rows):
    sets = [(r[0], shingles(r[1])) for r in rows]
    root = {i: i for i, _ in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for at, (i, a) in enumerate(sets):
        for j, b in sets[:at]:
            common = len(a & b)
            if a and b and 100 * common >= 80 * len(a | b):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return sorted((i, len(s), find(i)) for i, s in sets)


def made_up_documents():
    """Invented word salad: originals, near copies at all distances around the threshold, and odd texts."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)] + ["É", "é", "UP", "up"]
    rows = [None, "", "  \n", "One two", "one TWO", "one two three", "É", "é", "a b c d e", "A b\tc d  e"]
    for _ in range(25):
        text = rng.choices(words, k=rng.choice([6, 30, 120, 400]))
        rows.append(" ".join(text))
        for _ in range(rng.randint(0, 12)):
            copy = list(text)
            for _ in range(rng.randint(0, 1 + len(text) // 40)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append(" ".join(copy))
    ids = rng.sample(range(1000), len(rows))
    return [(i, t, None, None, None) for i, t in zip(ids, rows)]


def collected(df):
    return sorted((r.doc_id, r.n_shingles, r.component_id) for r in df.collect())


def test_equals_all_pairs(spark):
    rows = made_up_documents()
    assert collected(near_duplicate_groups(spark.createDataFrame(rows, SCHEMA).repartition(5))) == groups_directly(rows)


def test_large_groups_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK_DOCUMENTS", 3)
    rows = made_up_documents()
    assert collected(near_duplicate_groups(spark.createDataFrame(rows, SCHEMA))) == groups_directly(rows)


def test_empty_table_and_repeated_rows(spark):
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(4, "same words in both of these", None, None, None)] * 2 + [(None, "same words in both of these", None, None, None)]
    got = near_duplicate_groups(spark.createDataFrame(rows + [(None, "alone", None, None, None)], SCHEMA)).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in got) == [
        ("4", 2, "4"), ("4", 2, "4"), ("None", 1, "None"), ("None", 2, "4")
    ]


def test_memory_for_shingles_follows_a_slice_not_the_batch():
    # Texts made up for the test.
    texts = pa.array([" ".join(f"w{(i * 7919 + j) % 99_991}" for j in range(400)) for i in range(2_000)])
    batch = pa.record_batch({"doc_id": np.arange(len(texts)), "text": texts})
    tracemalloc.start()
    rows = sum(out.num_rows for out in shingle_join._outlines(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == len(texts)
    assert peak < 40_000_000


def test_memory_for_signatures_stays_below_that_of_the_sets():
    sets, first = np.arange(2_000_000, dtype=np.uint64), np.arange(0, 2_000_001, 250)
    tracemalloc.start()
    marks = shingle_join.signatures(sets, first)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (np.bitwise_count(marks).sum(axis=1) == 250).all()
    assert peak < sets.nbytes
