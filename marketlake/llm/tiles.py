"""Tiles: groups of rows that one task compares, with large groups cut into blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tile_list(row_id: str, group: str, blocks: str) -> Column:
    """All tiles of a row whose ``group`` is cut into ``blocks``: one for its own block with each block, so any two rows of the group meet."""
    own = F.pmod(F.xxhash64(row_id), F.col(blocks))
    others = F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1)
    return F.transform(others, lambda other: F.xxhash64(F.col(group), F.least(own, other), F.greatest(own, other)))


def in_tiles(rows: DataFrame, row_id: str, group: str, blocks: str) -> DataFrame:
    """Replace ``group`` and ``blocks`` by own_block and tile, with one row for each tile of a row."""
    return (
        rows.withColumn("own_block", F.pmod(F.xxhash64(row_id), F.col(blocks)))
        .withColumn("tile", F.explode(tile_list(row_id, group, blocks)))
        .drop(group, blocks)
    )


def whole_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One batch per tile, from rows sorted by ``tile``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        tile = batch.column("tile").to_numpy()
        cuts = np.append(0, np.flatnonzero(np.diff(tile)) + 1)
        if held and held[0].column("tile")[0].as_py() != tile[0]:
            yield _joined(held)
            held = []
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            yield _joined([*held, batch.slice(a, b - a)])
            held = []
        held.append(batch.slice(int(cuts[-1])))
    if held:
        yield _joined(held)


def _joined(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    return parts[0] if len(parts) == 1 else pa.Table.from_batches(parts).combine_chunks().to_batches()[0]


def link_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    """Links as a batch with columns a and b."""
    pairs = np.array(links, np.int64).reshape(-1, 2)
    return pa.record_batch({"a": pairs[:, 0], "b": pairs[:, 1]})
