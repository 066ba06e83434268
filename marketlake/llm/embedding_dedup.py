"""Near-duplicate embeddings by cross-polytope hashing with multiprobe buckets.

A fast Hadamard rotation with random signs turns a vector so that its largest
coordinate names the nearest of 2d axis directions. Two such directions form a
bucket of one hash table. A vector is filed in its own bucket and in those next
closest to it, for each table. Candidates are pairs that share a bucket; their
cosine is then computed exactly. At a cosine of 0.93 and 64 dimensions, a pair is
missed with a chance of about 6e-5.

Buckets are formed from ids alone. Only members of buckets with company are sent
on with their vectors, in the precision in which these are stored. Pairs are
counted, not listed: the tile of a pair's first common bucket adds it to both
vectors' link counts and reports a spanning forest of its links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.components import connected_components
from marketlake.llm.tiles import in_tiles, whole_tiles
from marketlake.session import fresh_work_dir
from marketlake.sources.tables import stage

MIN_COSINE = 0.93
TABLES, PROBES, TURNS = 4, 5, 3
BLOCK_VECTORS = 1_024


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of every row, in width * log(width) steps; the width is a power of two."""
    n, width = rows.shape
    span = 1
    while span < width:
        halves = rows.reshape(n, -1, 2, span)
        rows = np.stack([halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]], axis=2).reshape(n, width)
        span *= 2
    return rows / np.sqrt(width)


def buckets(vectors: np.ndarray) -> np.ndarray:
    """Bucket numbers of unit vectors by table and probe, the own bucket first: shape (rows, TABLES, PROBES)."""
    n, size = vectors.shape
    width = max(4, 1 << max(0, size - 1).bit_length())
    padded = np.zeros((n, width))
    padded[:, :size] = vectors
    signs = np.random.default_rng(width).choice([-1.0, 1.0], (TABLES, 2, TURNS, width))
    found = np.zeros((n, TABLES, PROBES), np.int64)
    for table in range(TABLES):
        codes, losses = [], []
        for turns in signs[table]:
            turned = padded
            for flip in turns:
                turned = hadamard(turned * flip)
            nearest = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :PROBES]
            value = np.take_along_axis(turned, nearest, axis=1)
            codes.append(2 * nearest + (value > 0))
            losses.append((np.abs(value[:, :1]) - np.abs(value)) ** 2)
        code = (codes[0][:, :, None] * 2 * width + codes[1][:, None, :]).reshape(n, -1)
        loss = (losses[0][:, :, None] + losses[1][:, None, :]).reshape(n, -1)
        best = np.argsort(loss, axis=1, kind="stable")[:, :PROBES]
        found[:, table] = np.take_along_axis(code, best, axis=1)
    return found


def _rows(column: pa.Array, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    # A power of two brings the largest component near 1 without rounding.
    vectors = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1))[1][:, None])
    return vectors / np.linalg.norm(vectors, axis=1)[:, None]


def _hashed(batches: Iterator[pa.RecordBatch], kind: type) -> Iterator[pa.RecordBatch]:
    """Every vector once, as bytes of ``kind``, with its buckets by table and probe."""
    for batch in batches:
        sizes = batch.column("vector").value_lengths().to_numpy()
        for size in np.unique(sizes):
            for at in range(0, int((sizes == size).sum()), 1_000):
                rows = np.flatnonzero(sizes == size)[at : at + 1_000]
                part = batch.take(pa.array(rows))
                vectors = part.column("vector").flatten().to_numpy().reshape(len(rows), int(size)).astype(kind)
                own = buckets(_unit(vectors)).reshape(len(rows), -1)
                yield pa.record_batch(
                    {
                        "label": part.column("label"),
                        "size": np.full(len(rows), size, np.int32),
                        "vec_id": part.column("vec_id"),
                        "copies": part.column("copies"),
                        "bytes": pa.array([v.tobytes() for v in vectors], pa.binary()),
                        "buckets": pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * own.shape[1]), pa.array(own.ravel())),
                        "codes": pa.array([b.tobytes() for b in own.astype(np.int32)], pa.binary()),
                    }
                )


def _meeting_place(one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First table in which pairs share a bucket, and the lowest bucket that they share there."""
    common = (one[:, :, :, None] == other[:, :, None, :]).any(axis=3)
    table = common.any(axis=2).argmax(axis=1)
    row = np.arange(len(table))
    return table, np.where(common[row, table], one[row, table], np.iinfo(np.int32).max).min(axis=1)


def _tile_links(batches: Iterator[pa.RecordBatch], min_cosine: float, kind: type) -> Iterator[pa.RecordBatch]:
    """Per tile, (a, b, links): links found for vector a, and b, a vector that the tile's links reach it from."""
    for tile in whole_tiles(batches):
        n = tile.num_rows
        if n < 2:
            continue
        order = np.argsort(tile.column("vec_id").to_numpy(), kind="stable")
        tile = tile.take(pa.array(order))
        ids, copies, block = (tile.column(c).to_numpy() for c in ("vec_id", "copies", "own_block"))
        unit = _unit(_rows(tile.column("bytes"), kind))
        near = np.triu(unit @ unit.T >= min_cosine, 1)
        if block.min() != block.max():
            near &= block[:, None] != block[None, :]
        one, other = np.nonzero(near)
        if not len(one):
            continue
        own = _rows(tile.column("codes"), np.int32).reshape(n, TABLES, PROBES)
        here = np.zeros(len(one), bool)
        for at in range(0, len(one), 100_000):
            part = slice(at, at + 100_000)
            table, bucket = _meeting_place(own[one[part]], own[other[part]])
            here[part] = (table == tile.column("hash_table")[0].as_py()) & (bucket == tile.column("bucket")[0].as_py())
        one, other = one[here], other[here]
        links = np.bincount(one, copies[other], minlength=n) + np.bincount(other, copies[one], minlength=n)
        near = np.zeros((n, n), bool)
        near[one, other] = near[other, one] = True
        root, rest = np.arange(n), np.ones(n, bool)
        for start in range(n):
            frontier = [start] if rest[start] else []
            rest[start] = False
            while frontier:
                found = np.flatnonzero(near[frontier.pop()] & rest)
                rest[found], root[found] = False, start
                frontier += found.tolist()
        linked = links > 0
        yield pa.record_batch({"a": ids[linked], "b": ids[root[linked]], "links": links[linked].astype(np.int64)})


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Return vec_id, n_links, component_id and kept for every row of ``vectors`` (vec_id, embedding, label).

    Vectors link when their labels are equal and not null and their cosine is at
    least ``min_cosine``. n_links counts the other rows linked directly, and
    component_id is the smallest vec_id reachable by links, the row's own included.
    kept marks the rows that bear that id. Vectors that are null, empty or zero, or
    hold null or non-finite components, link with nothing, nor do rows without
    vec_id. Vectors of different lengths don't link. Identical vectors are compared
    once for all their rows.
    """
    work = fresh_work_dir(vectors.sparkSession, "vectors")
    as_double = F.transform("embedding", lambda x: x.cast("double"))
    finite = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select("vec_id", "label", as_double.alias("vector"))
    usable = F.coalesce(finite & F.col("label").isNotNull() & F.col("vec_id").isNotNull(), F.lit(False))
    rows = rows.select("vec_id", F.when(usable, F.col("label")).alias("label"), F.when(usable, F.col("vector")).alias("vector"))
    same = ["label", "vector"]
    distinct = stage(rows.where("vector is not null").groupBy(*same).agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), f"{work}/distinct")

    types = dict(vectors.dtypes)
    kind = np.float32 if types["embedding"] == "array<float>" else np.float64
    hashed = stage(
        distinct.mapInArrow(
            lambda b: _hashed(b, kind),
            f"label {types['label']}, size int, vec_id long, copies long, bytes binary, buckets array<long>, codes binary",
        ),
        f"{work}/hashed",
    ).withColumn("content", F.xxhash64("label", "bytes"))
    filed = hashed.select("vec_id", "content", "label", "size", F.posexplode("buckets").alias("probe", "bucket"))
    filed = filed.withColumn("hash_table", F.floor(F.col("probe") / PROBES).cast("int"))
    filed = filed.select("vec_id", "content", "hash_table", "bucket", F.xxhash64("label", "size", "hash_table", "bucket").alias("place"))
    crowds = filed.groupBy("place").agg(F.count("*").alias("n")).where("n > 1").select("place", F.ceil(F.col("n") / BLOCK_VECTORS).alias("blocks"))
    links = stage(
        in_tiles(filed.join(crowds, "place"), "vec_id", "place", "blocks")
        .join(hashed.select("vec_id", "content", "copies", "bytes", "codes"), ["vec_id", "content"])
        .drop("content")
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(lambda b: _tile_links(b, min_cosine, kind), "a long, b long, links long"),
        f"{work}/links",
    )
    counts = links.groupBy(F.col("a").alias("vec_id")).agg(F.sum("links").alias("links"))
    components = connected_components(links.select("a", "b"))
    resolved = stage(
        distinct.join(counts, "vec_id", "left")
        .join(components, F.col("vec_id") == F.col("node"), "left")
        .select(*same, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")),
        f"{work}/resolved",
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.join(resolved, same, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept")
    )
