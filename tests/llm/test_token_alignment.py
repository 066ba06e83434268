"""Token alignment against a token-by-token merge. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from marketlake.llm.queries import BYTE_LEVEL_FILE, PIECE_FILE
from marketlake.llm.token_alignment import PAIR_BASE, Tokenizers, add_pair_counts, align_tokens, merge_ends
from marketlake.sources.tables import stage


@pytest.fixture(scope="module")
def tokenizers():
    return Tokenizers.read(*(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_LEVEL_FILE, PIECE_FILE)))


def merged_directly(a, b):
    """Links and groups of two lists of (id, bytes) that spell the same text."""
    i = j = 0
    end_a, end_b = len(a[0][1]), len(b[0][1])
    links, groups, own = [], [], ([a[0][0]], [b[0][0]])
    while True:
        links.append((a[i][0], b[j][0]))
        next_a, next_b = end_a <= end_b, end_b <= end_a
        if next_a and next_b:
            groups.append(own)
            own = ([], [])
        i, j = i + next_a, j + next_b
        if i == len(a):
            return links, groups
        if next_a:
            end_a += len(a[i][1])
            own[0].append(a[i][0])
        if next_b:
            end_b += len(b[j][1])
            own[1].append(b[j][0])


def aligned_directly(tokenizers, texts):
    plain = Tokenizer.from_str(tokenizers.byte_level)
    plain.encode_special_tokens = True
    found = []
    for text in texts:
        a = [(i, tokenizers.a_tokens[i]) for i in plain.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, tokenizers.b_tokens[i]) for i in tokenizers.b.encode(text or "")]
        same = text and all(b"".join(t for _, t in own) == (" " + text).encode() for own in (a, b))
        found.append((len(a), len(b), *merged_directly(a, b)) if same else (0, 0, [], []))
    counts = Counter(pair for *_, links, _ in found for pair in set(links))
    highest = Counter()
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    rows = []
    for n_a, n_b, links, groups in found:
        written = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)
        rows.append((n_a, n_b, len(groups), len(links), written, sum(counts[p] == highest[p[0]] for p in links), sum(counts[p] for p in links)))
    return rows


def made_up_texts():
    rng = random.Random(2)
    odd = [None, "", " ", "  two  spaces ", "\n\n\ttab", "under▁score", "<|endoftext|> <s></s>", "é👩‍👩‍👧 漢字かな", "é", " x　y", "a" * 3000, "\x00nul", "12345 6.7", "▁"]
    return odd + [" ".join("".join(rng.choices("abcdeéßж漢 ", k=rng.randint(1, 9))) for _ in range(rng.choice([1, 20, 300]))) for _ in range(30)] + ["the cat"] * 4


def collected(df):
    return {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, r.n_best, r.count_sum) for r in df.collect()}


@pytest.mark.parametrize("known_pairs", [0, 40, 100_000])
def test_equals_merging_one_by_one(spark, scratch, tokenizers, known_pairs):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    counted = add_pair_counts(stage(align_tokens(docs, tokenizers), f"{scratch}/aligned"), known_pairs)
    assert collected(counted) == dict(enumerate(aligned_directly(tokenizers, texts)))


def test_pieces_of_any_size_give_the_same_links():
    rng = np.random.default_rng(0)
    for _ in range(20):
        a, b = (np.append(np.sort(rng.choice(499, rng.integers(1, 200), replace=False)) + 1, 500) for _ in range(2))
        whole = sorted(zip(*(x.tolist() for x in merge_ends(a, b, 10_000))))
        starts = [np.append(0, ends[:-1]) for ends in (a, b)]
        assert [link[:2] for link in whole] == [(i, j) for i in range(len(a)) for j in range(len(b)) if starts[0][i] < b[j] and starts[1][j] < a[i]]
        for size in (1, 2, 7, 64):
            assert sorted(zip(*(x.tolist() for x in merge_ends(a, b, size)))) == whole


def test_empty_table_repeated_rows_and_clashing_names(spark, scratch, tokenizers):
    schema = "doc_id long, text string, pair long, links long, best string, documents string, n_a string"
    assert add_pair_counts(stage(align_tokens(spark.createDataFrame([], schema), tokenizers), f"{scratch}/none")).count() == 0
    rows = [(1, "same text", 5, 6, "x", "y", "old")] * 3
    aligned = stage(align_tokens(spark.createDataFrame(rows, schema), tokenizers), f"{scratch}/rows")
    got = add_pair_counts(aligned, known_pairs=1).collect()
    assert len(got) == 3 and len(set(got)) == 1
    assert (got[0].pair, got[0].links, got[0].best, got[0].documents) == (5, 6, "x", "y")
    assert got[0].count_sum == 3 * got[0].n_links == 3 * sum(aligned.first().pair_links)
    assert all(pair // PAIR_BASE < len(tokenizers.a_tokens) for pair in aligned.first().pairs)
