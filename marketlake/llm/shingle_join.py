"""Join documents whose word shingles overlap, in size-banded tiles with hashed bitmap signatures.

1. One pass over the texts turns every document into an outline: the size of
   its shingle set, a 512-bit bitmap signature and 39 cell keys, each made of
   three minima of the set under random orders. Two sets with a Jaccard
   similarity of 0.8 share no cell with a chance below 1e-12, in the order of a
   64-bit hash collision. Documents with equal sets go on as one.
2. Documents that share a cell and have neighbouring size bands meet in a tile.
   A bit of the signature is the parity of the shingles hashed to it, so the
   number of differing bits bounds the number of differing shingles from below
   and the overlap from above. Pairs that pass are joined to candidate groups.
3. Each candidate's shingle set is computed once and goes to the tiles of its
   group, where sorted-array intersection decides exactly which pairs link.

A tile reports the links of a spanning forest, never all its pairs: a pair is
left out only when other links already connect it. Cells and groups that are
too large for one task are cut into blocks, and every pair of blocks is a tile.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.components import connected_components
from marketlake.llm.tiles import in_tiles, link_batch, tile_list, whole_tiles
from marketlake.llm.words import Words, mix, runs_of, split_words, text_slices
from marketlake.session import fresh_work_dir
from marketlake.sources.tables import stage

SHINGLE_WORDS = 5
LINK_PERCENT = 80
SIGNATURE_BITS = 512
SIGNATURES_AT_ONCE = 512
CELLS, CELL_MINIMA = 39, 3
BLOCK_DOCUMENTS = 4_096
BLOCK_SHINGLES = 4_000_000

_ORDERS = np.random.default_rng(7).integers(0, 2**63, CELLS * CELL_MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every text, end to end, and where each text's begin."""
    counts, texts = words.count(), len(words.first) - 1
    runs = runs_of(words.hashes, SHINGLE_WORDS)
    owner = np.repeat(np.arange(texts), counts)[: len(runs)]
    inside = np.arange(len(runs)) + SHINGLE_WORDS <= words.first[owner + 1]
    runs, owner = runs[inside], owner[inside]
    few = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    if len(few):
        whole = [runs_of(words.hashes[words.first[i] : words.first[i + 1]], int(counts[i]))[0] + np.uint64(counts[i]) for i in few]
        runs, owner = np.append(runs, np.array(whole, np.uint64)), np.append(owner, few)
    order = np.lexsort((runs, owner))
    runs, owner = runs[order], owner[order]
    if len(runs):
        new = np.append(True, (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1]))
        runs, owner = runs[new], owner[new]
    return runs, np.searchsorted(owner, np.arange(texts + 1))


def signatures(sets: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of bytes per set: bit i is the parity of the shingles hashed to i."""
    marks = np.zeros((len(first) - 1, SIGNATURE_BITS // 8), np.uint8)
    for at in range(0, len(marks), SIGNATURES_AT_ONCE):
        bounds = first[at : at + SIGNATURES_AT_ONCE + 1]
        texts = len(bounds) - 1
        place = np.repeat(np.arange(texts) * SIGNATURE_BITS, np.diff(bounds))
        place += (sets[bounds[0] : bounds[-1]] % np.uint64(SIGNATURE_BITS)).astype(np.int64)
        bits = np.bincount(place, minlength=texts * SIGNATURE_BITS)
        marks[at : at + texts] = np.packbits((bits & 1).astype(np.uint8).reshape(texts, SIGNATURE_BITS), axis=1)
    return marks


def _outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, to, texts in text_slices(batch.column("text")):
            sets, first = shingle_sets(split_words(texts, fold_case=True))
            sizes = np.diff(first)
            full = np.flatnonzero(sizes)
            begins = first[:-1][full]
            cells = np.zeros((len(full), CELLS), np.uint64)
            keys = np.zeros((2, to - at), np.uint64)
            if len(full):
                for i, order in enumerate(_ORDERS):
                    lowest = np.minimum.reduceat(sets * order, begins)
                    cells[:, i // CELL_MINIMA] = mix(cells[:, i // CELL_MINIMA] + lowest + np.uint64(i))
                keys[0, full] = np.add.reduceat(sets, begins)
                keys[1, full] = np.add.reduceat(mix(sets), begins)
            offsets = np.append(0, np.cumsum((sizes > 0) * CELLS)).astype(np.int32)
            marks = np.ascontiguousarray(signatures(sets, first))
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id").slice(at, to - at),
                    "n_shingles": sizes.astype(np.int64),
                    "set_a": keys[0].view(np.int64),
                    "set_b": keys[1].view(np.int64),
                    "signature": pa.array([row.tobytes() for row in marks], pa.binary()),
                    "cells": pa.ListArray.from_arrays(pa.array(offsets), pa.array(cells.ravel().view(np.int64))),
                }
            )


def _may_link(size: int, sizes: np.ndarray, signature: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Whether sizes and signatures leave room for a link: the overlap is at most half of what the differing bits leave of both sets."""
    both = sizes + size
    differing = np.bitwise_count(others ^ signature).sum(axis=1, dtype=np.int64)
    overlap = np.minimum(np.minimum(sizes, size), (both - differing) // 2)
    return 100 * overlap >= LINK_PERCENT * (both - overlap)


def _forest(ids: np.ndarray, sizes: np.ndarray, marks: np.ndarray, linked: Callable[[int, np.ndarray], np.ndarray] | None) -> list[tuple[int, int]]:
    """Links that connect all linked members of a tile. Every member is compared with all that nothing has reached yet."""
    links, rest = [], np.arange(len(ids))
    while len(rest):
        frontier, rest = [rest[0]], rest[1:]
        while frontier and len(rest):
            at = frontier.pop()
            near = _may_link(int(sizes[at]), sizes[rest], marks[at], marks[rest])
            if linked and near.any():
                near[near] = linked(at, rest[near])
            found, rest = rest[near], rest[~near]
            links += [(int(ids[at]), int(ids[x])) for x in found]
            frontier += found.tolist()
    return links


def _binary_rows(column: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary column as one array of ``dtype``, and the rows' bounds in it."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    width = np.dtype(dtype).itemsize
    values = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return values.view(dtype), (offsets - offsets[0]) // width


def _candidate_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    links: list[tuple[int, int]] = []
    for tile in whole_tiles(batches):
        if tile.num_rows > 1:
            marks = _binary_rows(tile.column("signature"), np.uint64)[0].reshape(tile.num_rows, -1)
            links += _forest(tile.column("doc_id").to_numpy(), tile.column("n_shingles").to_numpy(), marks, None)
        if len(links) > 50_000:
            yield link_batch(links)
            links = []
    yield link_batch(links)


def _set_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, to, texts in text_slices(batch.column("text")):
            sets, first = shingle_sets(split_words(texts, fold_case=True))
            rows = [sets[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
            yield pa.record_batch(
                {"tiles": batch.column("tiles").slice(at, to - at), "doc_id": batch.column("doc_id").slice(at, to - at), "shingles": pa.array(rows, pa.binary())}
            )


def _exact_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for tile in whole_tiles(batches):
        if tile.num_rows < 2:
            continue
        values, first = _binary_rows(tile.column("shingles"), np.uint64)
        sets = [values[a:b] for a, b in zip(first[:-1], first[1:])]

        def linked(at: int, others: np.ndarray) -> np.ndarray:
            own, found = sets[at], np.zeros(len(others), bool)
            for i, other in enumerate(others):
                theirs = sets[other]
                place = np.minimum(np.searchsorted(own, theirs), len(own) - 1)
                common = int(np.count_nonzero(own[place] == theirs))
                found[i] = 100 * common >= LINK_PERCENT * (len(own) + len(theirs) - common)
            return found

        marks = signatures(values, first).view(np.uint64)
        yield link_batch(_forest(tile.column("doc_id").to_numpy(), np.diff(first), marks, linked))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Return (doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text, ...).

    A document's set holds its distinct runs of five words, A-Z lower-cased; with
    fewer words, the whole sequence; without words, nothing. Two documents link
    when their sets have a Jaccard similarity of 0.8 or more, and component_id is
    the smallest doc_id reachable by links. Empty and null texts link with
    nothing. Rows that share a doc_id count as one document. A row without doc_id
    joins the component of equal texts, or gets a null component_id.
    """
    work = fresh_work_dir(docs.sparkSession, "shingles")
    outlines = stage(
        docs.select("doc_id", "text").mapInArrow(
            _outlines, "doc_id long, n_shingles long, set_a long, set_b long, signature binary, cells array<long>"
        ),
        f"{work}/outlines",
    )
    same_set = ["set_a", "set_b", "n_shingles"]
    distinct = stage(
        outlines.where("n_shingles > 0 and doc_id is not null")
        .groupBy(*same_set)
        .agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature"), F.first("cells").alias("cells")),
        f"{work}/distinct",
    )

    band = F.floor(F.log("n_shingles") / F.log(F.lit(100 / LINK_PERCENT)))
    members = distinct.select("doc_id", F.explode("cells").alias("cell"), band.alias("band")).select(
        "doc_id", F.explode(F.array(F.xxhash64("cell", "band"), F.xxhash64("cell", F.col("band") + 1))).alias("cell")
    )
    crowds = members.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1")
    crowds = crowds.select("cell", F.ceil(F.col("n") / BLOCK_DOCUMENTS).alias("blocks"))
    meeting = in_tiles(members.join(crowds, "cell"), "doc_id", "cell", "blocks")
    candidates = connected_components(
        meeting.join(distinct.select("doc_id", "n_shingles", "signature"), "doc_id")
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(_candidate_links, "a long, b long")
    ).join(distinct.groupBy(F.col("doc_id").alias("node")).agg(F.sum("n_shingles").alias("n_shingles")), "node")

    weights = candidates.groupBy("component").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_DOCUMENTS, F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks")
    )
    grouped = candidates.join(weights, "component").select(F.col("node").alias("doc_id"), tile_list("node", "component", "blocks").alias("tiles"))
    links = (
        docs.select("doc_id", "text")
        .join(grouped, "doc_id")
        .mapInArrow(_set_rows, "tiles array<long>, doc_id long, shingles binary")
        .select(F.explode("tiles").alias("tile"), "doc_id", "shingles")
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(_exact_links, "a long, b long")
    )
    components = connected_components(links)
    resolved = stage(
        distinct.join(components, distinct["doc_id"] == components["node"], "left").select(
            *same_set, F.coalesce("component", "doc_id").alias("component_id")
        ),
        f"{work}/resolved",
    )
    return outlines.join(resolved, same_set, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
