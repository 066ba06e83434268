"""Exact top-k search by inner product in three phases around one threshold per query.

Queries and candidates are packed into blocks of narrow whole numbers, and every
pair of blocks is a tile that matrix products score. Blocks hold a bounded number
of components, so what travels to the tiles stays close to the size of the
vectors, and a task's memory does not depend on how many there are.

1. Every tile reports, for each of its queries, only its k best scores.
2. The k-th best of all reported scores is a safe cutoff: at least k candidates
   reach it, so no lower score can be among the k best. The cutoffs travel to the
   tiles with the query blocks.
3. The tiles score again and report the candidates that reach the cutoff, of
   equal ones those with the smallest ids, k at most. These few are ranked exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.tiles import whole_tiles

BLOCK_QUERIES = BLOCK_VECTORS = 16_384
BLOCK_VALUES = 1 << 20
SCORES_AT_ONCE = 1 << 22
NO_SCORE = -(2**63 - 1)
BLOCK_SCHEMA = "block long, ids binary, cutoffs binary, width int, vectors binary"


def usable(vector: str) -> Column:
    """The vector is not null and all its components are finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & ~bad


def quantized(vector: str, scale: int) -> Column:
    """floor(scale * x) of every component, in double precision."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(float(scale))))


def _matrix(lists: pa.ListArray, sizes: np.ndarray) -> np.ndarray:
    """Rows of whole numbers; missing last components are 0."""
    values = lists.flatten().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(lists), max(1, int(sizes.max(initial=0)))), np.int64)
    owner = np.repeat(np.arange(len(lists)), sizes)
    rows[owner, np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    return rows


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per block: its distinct rows by vec_id, their components in the narrowest type that holds them."""
    for block in whole_tiles(batches):
        lists = block.column("vector")
        sizes = lists.value_lengths().to_numpy().astype(np.int64)
        ids, cutoffs = (block.column(name).to_numpy() for name in ("vec_id", "cutoff"))
        rows = np.column_stack([ids, cutoffs, sizes, _matrix(lists, sizes)])[np.argsort(ids, kind="stable")]
        if (rows[1:, 0] == rows[:-1, 0]).any():
            rows = np.unique(rows, axis=0)
        vectors = rows[:, 3:]
        kind = np.min_scalar_type(min(int(vectors.min()), -int(vectors.max()) - 1))
        yield pa.record_batch(
            {
                "block": block.column("tile").slice(0, 1),
                "ids": [rows[:, 0].tobytes()],
                "cutoffs": [rows[:, 1].tobytes()],
                "width": pa.array([vectors.shape[1]], pa.int32()),
                "vectors": [vectors.astype(kind).tobytes()],
            }
        )


def _unpacked(block: pa.StructScalar) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, cutoffs and vectors of a block."""
    ids, cutoffs = (np.frombuffer(block[name].as_buffer(), np.int64) for name in ("ids", "cutoffs"))
    vectors, width = block["vectors"].as_buffer(), block["width"].as_py()
    return ids, cutoffs, np.frombuffer(vectors, f"i{vectors.size // (len(ids) * width)}").reshape(-1, width)


def _largest(values: np.ndarray) -> int:
    return max(int(values.max()), -int(values.min()))


def _scores(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For some queries of a tile at a time: their ids and cutoffs, the candidates' ids and all scores; a query's own rows get ``NO_SCORE``."""
    for batch in batches:
        for row in range(batch.num_rows):
            (queries, cutoffs, q), (candidates, _, c) = (_unpacked(batch.column(side)[row]) for side in ("query", "candidate"))
            width = min(q.shape[1], c.shape[1])
            bound = _largest(q) * _largest(c) * width
            # Floats hold whole numbers below 2**24 exactly, doubles those below 2**53, and both multiply much faster.
            kind = np.float32 if bound < 2**24 else np.float64 if bound < 2**53 else np.int64
            turned = c[:, :width].astype(kind).T
            own = [np.searchsorted(candidates, queries, side) for side in ("left", "right")]
            step = max(1, SCORES_AT_ONCE // len(candidates))
            for at in range(0, len(queries), step):
                scores = q[at : at + step, :width].astype(kind) @ turned
                first, last = (side[at : at + step] for side in own)
                for i in np.flatnonzero(first < last):
                    scores[i, first[i] : last[i]] = NO_SCORE
                yield queries[at : at + step], cutoffs[at : at + step].astype(kind), candidates, scores


def _best_scores(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for queries, _, candidates, scores in _scores(batches):
        others = max(0, len(candidates) - k)
        best = np.partition(scores, others, axis=1)[:, others:]
        known = best != NO_SCORE
        yield pa.record_batch({"query_id": np.repeat(queries, known.sum(axis=1)), "score": best[known].astype(np.int64)})


def _sufficient(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for queries, cutoffs, candidates, scores in _scores(batches):
        row, column = np.divmod(np.flatnonzero(scores >= cutoffs[:, None]), len(candidates))
        found = scores[row, column].astype(np.int64)
        order = np.lexsort((column, -found, row))
        best = order[np.arange(len(row)) - np.searchsorted(row, row) < k]
        yield pa.record_batch({"query_id": queries[row[best]], "vec_id": candidates[column[best]], "score": found[best]})


def _blocks_needed(rows: DataFrame, size: int) -> int:
    """How many blocks of about ``size`` vectors, and at most about ``BLOCK_VALUES`` components, the rows fill."""
    count, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    return max(1, -(-count // size), -(-count * (width or 0) // BLOCK_VALUES))


def _blocks(rows: DataFrame, count: int) -> DataFrame:
    """Pack the distinct rows of (vec_id, vector, cutoff) into ``count`` blocks. Repeated rows meet in one block."""
    dealt = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(count)).alias("tile"), "vec_id", "vector", "cutoff")
    return dealt.repartition("tile").sortWithinPartitions("tile").mapInArrow(_packed, BLOCK_SCHEMA)


def _tile_rows(queries: DataFrame, candidates: DataFrame, counts: tuple[int, int]) -> DataFrame:
    """Pair every query block with every candidate block, each pair on a key of its own."""
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))
    whole = lambda name: F.struct("ids", "cutoffs", "width", "vectors").alias(name)
    queries = queries.select(F.col("block").alias("query_block"), numbers(counts[1]).alias("candidate_block"), whole("query"))
    candidates = candidates.select(F.col("block").alias("candidate_block"), numbers(counts[0]).alias("query_block"), whole("candidate"))
    return queries.join(candidates, ["query_block", "candidate_block"]).select("query", "candidate")


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """The k best candidates of every query: (query_id, rank, vec_id, score).

    Both tables hold (vec_id: long, vector: array of whole numbers). The score is
    the inner product, missing last components being 0; ties go to the smaller
    vec_id. A query never finds rows with its own vec_id. All candidates are
    returned if there are fewer than k, and repeated candidate rows count once.
    Null vec_ids and vectors take no part.
    """
    known = "vec_id is not null and vector is not null"
    queries = queries.where(known).select("vec_id", "vector").dropDuplicates(["vec_id"])
    vectors = vectors.where(known).select("vec_id", "vector")
    counts = _blocks_needed(queries, BLOCK_QUERIES), _blocks_needed(vectors, BLOCK_VECTORS)
    no_cutoff = F.lit(NO_SCORE).cast("long").alias("cutoff")
    candidates = _blocks(vectors.select("*", no_cutoff), counts[1])
    asked = _blocks(queries.select("*", no_cutoff), counts[0])
    reported = _tile_rows(asked, candidates, counts).mapInArrow(lambda b: _best_scores(b, k), "query_id long, score long")

    best = Window.partitionBy("query_id").orderBy(F.desc("score"))
    cutoffs = (
        reported.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k).groupBy("query_id").agg(F.min("score").alias("cutoff"))
    )
    limited = _blocks(queries.join(cutoffs, queries["vec_id"] == cutoffs["query_id"]), counts[0])
    sufficient = _tile_rows(limited, candidates, counts).mapInArrow(lambda b: _sufficient(b, k), "query_id long, vec_id long, score long")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return sufficient.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
