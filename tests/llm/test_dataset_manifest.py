"""Manifest proofs against trees built in plain Python. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from marketlake.llm import queries
from marketlake.llm.dataset_manifest import folded, prove_rows, row_digest, siblings

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def levels_of(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([sha("".join(below[i : i + 16])) for i in range(0, len(below), 16)])
    return levels


def path_of(levels, at):
    path = []
    for level in levels[:-1]:
        first = at // 16 * 16
        path.append(("".join(level[first:at]), "".join(level[at + 1 : first + 16])))
        at //= 16
    return path


def proofs_directly(leaves):
    """leaf -> (subroot, root, path) from (source, doc_id, leaf)."""
    sources = sorted({s for s, *_ in leaves}, key=lambda s: (s is not None, (s or "").encode()))
    rows = {s: [r[2] for r in sorted((r for r in leaves if r[0] == s), key=lambda r: (r[1] is not None, r[1] or 0, r[2]))] for s in sources}
    trees = {s: levels_of(rows[s]) for s in sources}
    top = levels_of([trees[s][-1][0] for s in sources])
    return {
        leaf: (trees[s][-1][0], top[-1][0], path_of(trees[s], i) + path_of(top, k))
        for k, s in enumerate(sources)
        for i, leaf in enumerate(rows[s])
    }


def check(spark, leaves):
    proved = prove_rows(spark.createDataFrame(leaves, "source string, doc_id long, leaf string").repartition(3)).collect()
    want = proofs_directly(leaves)
    assert sorted(r.leaf for r in proved) == sorted(leaf for *_, leaf in leaves)
    for r in proved:
        assert (r.subroot, r.root, [tuple(step) for step in r.path]) == want[r.leaf]


def test_trees_of_all_heights(spark):
    sizes = {"one": 1, "run": 16, "more": 17, None: 2, "": 3, "é": 257, "Z": 40}
    check(spark, [(s, i * 7 % 1000, sha(f"{s}-{i}")) for s, n in sizes.items() for i in range(n)])


def test_source_of_several_blocks_and_many_sources(spark):
    rows = [("large", i, sha(f"large-{i}")) for i in range(4096 * 2 + 1)]
    check(spark, rows + [(f"source {i}", i, sha(str(i))) for i in range(300)])


def test_single_row_and_empty_table(spark):
    check(spark, [("only", 5, sha("x"))])
    assert prove_rows(spark.createDataFrame([], "source string, doc_id long, leaf string")).count() == 0


def test_repeated_rows_null_ids_and_clashing_names(spark):
    rows = [("a", 1, sha("same"), 9)] * 20 + [("a", None, sha("no id"), 8)]
    names = ["tree", "place", "size", "node", "order", "root", "path", "range", "block"]
    leaves = spark.createDataFrame(rows, "source string, doc_id long, leaf string, digest long").withColumns({name: F.lit(1) for name in names})
    proved = prove_rows(leaves).withColumn("folded", folded(F.col("leaf"), F.col("path"))).collect()
    assert len(proved) == 21 and all(r.folded == r.root for r in proved)
    assert {r.digest for r in proved} == {8, 9} and {r.size for r in proved} == {1}
    assert len({r.root for r in proved}) == 1


def test_row_digest_tells_fields_apart(spark):
    rows = [("ab", "c", 1), ("a", "bc", 1), (None, "é", None), ("-", "é", None), ("", None, 12)]
    got = spark.createDataFrame(rows, "a string, b string, n long").select(row_digest(F.col("a"), F.col("b"), F.col("n"))).collect()
    want = ["2:ab1:c1:1", "1:a2:bc1:1", "-2:é-", "1:-2:é-", "0:-2:12"]
    assert [r[0] for r in got] == [sha(text) for text in want]


def test_query_finds_altered_texts(spark, scratch):
    rng = random.Random(1)
    rows = [(i, rng.choice(["Upper Case", "lower case", None, "ÉCOLE", ""]), "en", rng.choice(["x", "y", None]), i) for i in range(60)]
    docs = spark.createDataFrame(rows, DOCS)
    docs.write.parquet(f"{scratch}/documents.parquet")
    altered = {r.doc_id for r in docs.where("crc32(cast(cast(doc_id as string) as binary)) % 5 = 0").collect()}
    got = queries.manifest_proofs(spark, scratch).collect()
    assert len(got) == 60
    for r in got:
        text = rows[r.doc_id][1]
        assert r.verified == (r.doc_id not in altered or text in (None, "", "lower case"))
        assert r.verified == (r.folded_root == r.root)
    leaves = {(rows[r.doc_id][3], r.doc_id, r.leaf) for r in got}
    want = proofs_directly(list(leaves))
    assert all(r.proof_sha256 == sha("".join(a + b for a, b in want[r.leaf][2])) for r in got)


def test_siblings_of_a_lone_leaf(spark):
    proved = prove_rows(spark.createDataFrame([("a", 1, "x")], "source string, doc_id long, leaf string"))
    assert proved.select(siblings(F.col("path"))).first()[0] == ""
