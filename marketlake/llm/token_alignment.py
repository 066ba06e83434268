"""Align the tokens of two tokenizers and count which pairs of tokens share text.

Both tokenizers cut the same bytes, so aligning them means merging two sorted lists
of token ends. The merge is divided into pieces of equal work: a binary search along
each diagonal of the merge path finds how many ends of either list come before it.
A piece looks only at its own ends, whatever the length of the texts they come from,
and reports the pairs of tokens that overlap there and the places where both end.
Joined over all pieces, these places cut the tokens into groups.

Counts of pairs are looked up in a table of bounded size that holds the most frequent
ones; the others are joined.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.bpe import BYTE_LETTERS
from marketlake.llm.columns import schema_with
from marketlake.llm.words import text_slices
from marketlake.session import fresh_work_dir
from marketlake.sources.tables import stage

PIECE_ENDS = 65_536
KNOWN_PAIRS = 262_144
PAIR_BASE = 1 << 31
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
PAIR_COLUMNS = ["pairs", "pair_links"]
ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, pair_links array<int>"


@dataclass(frozen=True)
class Tokenizers:
    """Tokenizer A, byte-level BPE as JSON text, and tokenizer B, a piece model with byte fallback."""

    byte_level: str
    pieces: bytes

    @classmethod
    def read(cls, byte_level_path: str, piece_path: str) -> Tokenizers:
        with open(byte_level_path, encoding="utf-8") as a, open(piece_path, "rb") as b:
            return cls(a.read(), b.read())

    @cached_property
    def a_tokens(self) -> list[bytes]:
        read = json.loads(self.byte_level)
        special = {t["content"] for t in read["added_tokens"]}
        byte_of = {letter: byte for byte, letter in enumerate(BYTE_LETTERS)}
        return [b"" if t in special else bytes(byte_of[c] for c in t) for t in sorted(read["model"]["vocab"], key=read["model"]["vocab"].get)]

    @cached_property
    def b_tokens(self) -> list[bytes]:
        def content(piece: str) -> bytes:
            byte = re.fullmatch("<0x([0-9A-F]{2})>", piece)
            return bytes.fromhex(byte[1]) if byte else piece.replace("▁", " ").encode()

        return [content(self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]

    @cached_property
    def a(self) -> tiktoken.Encoding:
        # Ids of byte-level tokens follow the order of their merges, so they serve as ranks.
        ranks = {token: i for i, token in enumerate(self.a_tokens) if token}
        return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def b(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.pieces)


@dataclass
class _Worker:
    """Tables for looking up the bytes of tokens and writing their ids."""

    tokenizers: Tokenizers

    def __post_init__(self) -> None:
        self.bytes = [pa.array(t, pa.large_binary()) for t in (self.tokenizers.a_tokens, self.tokenizers.b_tokens)]
        self.sizes = [pc.binary_length(t).to_numpy() for t in self.bytes]
        self.ids = max(map(len, self.bytes))
        self.written = pa.array([f"{i}{mark}" for mark in (",", "|", ";", "") for i in range(self.ids)], pa.large_string())


@lru_cache(maxsize=1)
def _worker(tokenizers: Tokenizers) -> _Worker:
    """One per worker process, which keeps it from task to task."""
    return _Worker(tokenizers)


def split_path(a: np.ndarray, b: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
    """How many of the first ``diagonals`` ends, merged from two rising lists, come from ``a``, which goes first on ties."""
    low, high = np.maximum(diagonals - len(b), 0), np.minimum(diagonals, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        taken = np.zeros(len(diagonals), bool)
        taken[open_] = a[middle[open_]] <= b[diagonals[open_] - middle[open_] - 1]
        low, high = np.where(open_ & taken, middle + 1, low), np.where(open_ & ~taken, middle, high)
    return low


def merge_piece(a: np.ndarray, b: np.ndarray, i: slice, j: slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlaps, as places in ``a`` and ``b``, of the ends in one piece, and which of them end both tokens.

    The text between two neighbouring ends lies in one token of either list, so each
    distinct end stands for one overlap. An end of ``b`` that ``a`` has too belongs to
    the piece with the end of ``a``, which may be the one before.
    """
    partner = j.start + np.searchsorted(b[j], a[i])
    both = b[partner] == a[i]
    after = i.start + np.searchsorted(a[i], b[j], "right")
    single = (after == 0) | (a[after - 1] != b[j])
    own_a, own_b = np.arange(i.start, i.stop), np.arange(j.start, j.stop)[single]
    return np.concatenate([own_a, after[single]]), np.concatenate([partner, own_b]), np.concatenate([both, np.zeros(len(own_b), bool)])


def merge_ends(a: np.ndarray, b: np.ndarray, piece_ends: int = PIECE_ENDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same for two whole lists that end alike, piece by piece."""
    diagonals = np.append(np.arange(0, len(a) + len(b), piece_ends), len(a) + len(b))
    from_a = split_path(a, b, diagonals)
    from_b = diagonals - from_a
    pieces = [merge_piece(a, b, slice(i, k), slice(j, m)) for i, k, j, m in zip(from_a, from_a[1:], from_b, from_b[1:])]
    if not pieces:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    return tuple(map(np.concatenate, zip(*pieces)))


def _lists(counts: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32), values)


def _align(worker: _Worker, texts: list[str | None]) -> list[pa.Array]:
    """Columns of ``ALIGNED`` for some texts, whose bytes are put behind one another on one axis."""
    spaced = [(" " + text).encode() if text else b"" for text in texts]
    tokens = []
    for tokenize, known in ((_encode_a, worker.bytes[0]), (_encode_b, worker.bytes[1])):
        ids = tokenize(worker.tokenizers, texts)
        tokens.append([own if _spells(known, own, text) else own[:0] for own, text in zip(ids, spaced)])
    whole = [len(x) > 0 and len(y) > 0 for x, y in zip(*tokens)]
    tokens = [[own if w else own[:0] for own, w in zip(ids, whole)] for ids in tokens]
    n_a, n_b = (np.array([len(own) for own in ids], np.int64) for ids in tokens)
    a, b = (np.concatenate([np.zeros(0, np.int64), *ids]).astype(np.int64) for ids in tokens)
    at_a, at_b, both = merge_ends(np.cumsum(worker.sizes[0][a]), np.cumsum(worker.sizes[1][b]))
    rows = np.arange(len(texts))
    row = np.repeat(rows, n_a)
    links = np.bincount(row[at_a], minlength=len(texts))
    groups = np.bincount(row[at_a[both]], minlength=len(texts))

    # Sorting by text, then by pair, brings repeated pairs of a text together.
    order = np.lexsort((b[at_b], a[at_a], row[at_a]))
    keys, owner = (a[at_a] * PAIR_BASE + b[at_b])[order], row[at_a][order]
    first = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1]))[: len(keys)])
    repeats = np.diff(np.append(first, len(keys))).astype(np.int32)
    own_pairs = np.bincount(owner[first], minlength=len(texts))
    counted = [pa.array(x) for x in (n_a, n_b, groups.astype(np.int64), links.astype(np.int64))]
    written = _write_groups(worker, a, b, np.sort(at_a[both]), np.sort(at_b[both]), n_a, n_b)
    return [*counted, written, _lists(own_pairs, keys[first]), _lists(own_pairs, repeats)]


def _encode_a(tokenizers: Tokenizers, texts: list[str | None]) -> list[np.ndarray]:
    return [tokenizers.a.encode_to_numpy(" " + text, disallowed_special=()) if text else np.zeros(0, np.uint32) for text in texts]


def _encode_b(tokenizers: Tokenizers, texts: list[str | None]) -> list[np.ndarray]:
    return [np.array(ids, np.uint32) for ids in tokenizers.b.encode([text or "" for text in texts], num_threads=1)]


def _spells(known: pa.Array, ids: np.ndarray, text: bytes) -> bool:
    """Whether the tokens' bytes, joined, are the text."""
    return len(ids) > 0 and pa.py_buffer(text).equals(known.take(pa.array(ids)).buffers()[2])


def _write_groups(worker: _Worker, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> pa.Array:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3``, from the places of each group's last tokens."""
    sizes_a, sizes_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
    place_a = np.arange(len(a)) + np.repeat(last_b + 1 - sizes_b, sizes_a)
    place_b = np.arange(len(b)) + np.repeat(last_a + 1, sizes_b)
    a, b = a.copy(), b.copy()
    a[last_a] += worker.ids
    b[last_b] += 2 * worker.ids
    b[np.cumsum(n_b)[n_b > 0] - 1] += worker.ids
    entries = np.empty(len(a) + len(b), np.int64)
    entries[place_a], entries[place_b] = a, b
    joined = worker.written.take(pa.array(entries))
    ends = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset :][np.append(0, np.cumsum(n_a + n_b))]
    return pa.LargeStringArray.from_buffers(len(n_a), pa.py_buffer(ends), joined.buffers()[2]).cast(pa.string())


def align_tokens(docs: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """Add n_a, n_b, n_groups, n_links, groups, pairs and pair_links to ``docs`` (text, ...).

    Both tokenizers read a space and the text, special tokens being plain text. Groups
    are the shortest runs of tokens that begin and end at the same bytes in both:
    ``a1,a2|b1;a3|b2,b3``. A link is a token of A and one of B that overlap; pairs
    lists the distinct (A id * 2**31 + B id) of a text and pair_links the links of
    each. A text that is null, empty or changed by a tokenizer has no tokens: zeros
    and empty values. Existing columns with a new name are replaced.
    """
    names = [column.split()[0] for column in ALIGNED.split(", ")]
    docs = docs.drop(*names)

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker = _worker(tokenizers)
        for batch in batches:
            for at, to, texts in text_slices(batch.column("text")):
                columns = _align(worker, texts.to_pylist())
                yield pa.record_batch([*batch.slice(at, to - at).columns, *columns], [*batch.schema.names, *names])

    return docs.mapInArrow(aligned, schema_with(docs, ALIGNED))


def count_pairs(aligned: DataFrame) -> DataFrame:
    """How many documents hold each pair, and whether no pair with the same A token is in more: (pair, documents, best)."""
    counts = stage(
        aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents")),
        fresh_work_dir(aligned.sparkSession, "token-pairs"),
    )
    token = F.shiftright("pair", 31).alias("token")
    highest = counts.groupBy(token).agg(F.max("documents").alias("highest"))
    return counts.select("*", token).join(highest, "token").select("pair", "documents", (F.col("documents") == F.col("highest")).alias("best"))


def add_pair_counts(aligned: DataFrame, known_pairs: int = KNOWN_PAIRS) -> DataFrame:
    """Add n_best and count_sum to a written table from ``align_tokens``, in place of pairs and pair_links.

    A pair's count is the number of rows that hold it. n_best is the number of links
    whose count is the highest of their A token, ties included; count_sum adds up the
    counts of all links. The ``known_pairs`` most frequent pairs are looked up where
    the rows are; rows with others get the rest through a join.
    """
    work = fresh_work_dir(aligned.sparkSession, "token-counts")
    counts = stage(count_pairs(aligned), f"{work}/counts")
    known = counts.orderBy(F.desc("documents"), "pair").limit(known_pairs).toArrow().sort_by("pair")
    pairs, documents, best = (known[name].to_numpy() for name in ("pair", "documents", "best"))
    added = "__row long, n_best long, count_sum long, __others array<struct<pair:long,links:int>>"
    base = aligned.drop("n_best", "count_sum")
    kept = [name for name in base.columns if name not in PAIR_COLUMNS]

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, links = batch.column("pairs"), batch.column("pair_links").flatten().to_numpy()
            keys, sizes = own.flatten().to_numpy(), pc.list_value_length(own).to_numpy()
            row = np.repeat(np.arange(len(own)), sizes)
            at = np.minimum(np.searchsorted(pairs, keys), max(len(pairs) - 1, 0))
            found = pairs[at] == keys if len(pairs) else np.zeros(len(keys), bool)
            n_best, total = np.zeros(len(own), np.int64), np.zeros(len(own), np.int64)
            np.add.at(n_best, row[found], links[found] * best[at[found]])
            np.add.at(total, row[found], links[found] * documents[at[found]])
            others = pa.StructArray.from_arrays([keys[~found], links[~found]], ["pair", "links"])
            sums = [pa.array(n_best), pa.array(total), _lists(np.bincount(row[~found], minlength=len(own)), others)]
            rows = batch.select([*kept, "__row"])
            yield pa.record_batch([*rows.columns, *sums], [*rows.schema.names, "n_best", "count_sum", "__others"])

    numbered = stage(base.withColumn("__row", F.monotonically_increasing_id()), f"{work}/rows")
    found = numbered.mapInArrow(looked_up, schema_with(numbered.select(*kept), added))
    links = F.col("other.links")
    rest = (
        found.select("__row", F.explode("__others").alias("other"))
        .join(counts, F.col("other.pair") == F.col("pair"))
        .groupBy("__row")
        .agg(F.sum(F.when(F.col("best"), links).otherwise(0)).alias("__best"), F.sum(links * F.col("documents")).alias("__sum"))
    )
    sums = {"n_best": F.col("n_best") + F.coalesce("__best", F.lit(0)), "count_sum": F.col("count_sum") + F.coalesce("__sum", F.lit(0))}
    return found.join(rest, "__row", "left").withColumns(sums).select(*kept, *sums)
