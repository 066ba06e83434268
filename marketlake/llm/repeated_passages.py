"""Remove passages that already occur earlier in the corpus, with suffix trees partitioned by prefix.

1. Content picks an anchor word for every window (the start of the window's
   lowest-hashed run of five words), so equal windows have their anchor at the
   same place. Only about one word in nine is an anchor.
2. An anchor whose five words occur nowhere else has no equal window and is
   dropped.
3. The texts at the other anchors are range-partitioned from the anchor on. The
   range bounds are prefixes of whatever length it takes to give every task a
   share that fits its memory, so a frequent phrase spans several tasks.
4. Each task builds one subtree after the other, for the anchors that share
   their first five words. Its leaves are the suffixes that start at the windows
   of these anchors; the common prefixes of neighbours in sorted order give the
   internal nodes. A node at least one window deep is a repeat, and its leaves are
   the places where it occurs: all but the earliest go. For a subtree that reaches
   into a neighbouring task, the earliest places of each part are compared once more.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.columns import schema_with
from marketlake.llm.words import WHITE, runs_of, split_words, text_slices
from marketlake.session import fresh_work_dir
from marketlake.sources.tables import stage

PREFIX_WORDS = 5
_INDEX_BITS = np.uint64(28)
_SPACES = bytes(32 if WHITE[b] else b for b in range(256))


def _row_key() -> Column:
    """Identifies a document by id and text; rows repeated in full are one document."""
    return F.xxhash64("doc_id", "text")


def _anchors(hashes: np.ndarray, first: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor positions of all windows: (anchor, first window, last window, hash of the anchor's prefix)."""
    prefixes = runs_of(hashes, PREFIX_WORDS)
    reach = window - PREFIX_WORDS + 1
    none = np.zeros(0, np.int64)
    if len(prefixes) < reach:
        return none, none, none, np.zeros(0, np.uint64)
    order = (prefixes >> _INDEX_BITS << _INDEX_BITS) | np.arange(len(prefixes), dtype=np.uint64)
    lowest, span = order, 1
    while span < reach:
        step = min(span, reach - span)
        lowest = np.minimum(lowest[: len(lowest) - step], lowest[step:])
        span += step
    begins = np.arange(len(lowest))
    text = np.searchsorted(first, begins, "right")
    begins = begins[begins + window <= first[np.minimum(text, len(first) - 1)]]
    if not len(begins):
        return none, none, none, np.zeros(0, np.uint64)
    anchor = (lowest[begins] & ((np.uint64(1) << _INDEX_BITS) - np.uint64(1))).astype(np.int64)
    cut = np.flatnonzero((np.diff(anchor) != 0) | (np.diff(begins) != 1)) + 1
    head, tail = np.append(0, cut), np.append(cut, len(anchor)) - 1
    return anchor[head], begins[head], begins[tail], prefixes[anchor[head]]


def _prefix_rows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch.column("place").to_numpy(zero_copy_only=False)
        for at, to, texts in text_slices(batch.column("text")):
            words = split_words(texts)
            anchor, _, _, prefix = _anchors(words.hashes, words.first, window)
            owner = at + np.searchsorted(words.first, anchor, "right") - 1
            yield pa.record_batch({"prefix": prefix.view(np.int64), "place": keys[owner].astype(np.int64)})


def _shared_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep rows, sorted by prefix, whose neighbour has the same prefix; the ends of a partition stay, as their neighbour is elsewhere."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        prefix, key = (batch.column(c).to_numpy() for c in ("prefix", "place"))
        if held is None:
            yield pa.record_batch({"prefix": prefix[:1], "place": key[:1]})
        else:
            prefix, key = np.append(held[0], prefix), np.append(held[1], key)
        same = prefix[1:] == prefix[:-1]
        keep = np.append(False, same) | np.append(same, False)
        if held is not None:
            keep[0] |= held[2]
        yield pa.record_batch({"prefix": prefix[:-1][keep[:-1]], "place": key[:-1][keep[:-1]]})
        held = prefix[-1:], key[-1:], bool(keep[-1])
    if held is not None:
        yield pa.record_batch({"prefix": held[0], "place": held[1]})


def _spaced(text: bytes) -> bytes:
    """Words with one space after each."""
    return (b" ".join(text.split()) if b"  " in text else text) + b" "


def _suffix_rows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The text around every shared anchor: words before it that its windows reach, and its suffix."""
    for batch in batches:
        ids, keys, marks = batch.column("doc_id"), batch.column("row_key"), batch.column("prefixes")
        for at, to, texts in text_slices(batch.column("text")):
            words = split_words(texts)
            anchor, low, high, prefix = _anchors(words.hashes, words.first, window)
            owner = np.searchsorted(words.first, anchor, "right") - 1
            wanted = marks.slice(at, to - at)
            sizes = wanted.value_lengths().to_numpy()
            # A prefix counts only for the document it was marked in.
            salt = np.repeat(np.arange(to - at), sizes).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            shared = np.isin(prefix ^ (owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), wanted.flatten().to_numpy().view(np.uint64) ^ salt)
            anchor, low, high, owner = anchor[shared], low[shared], high[shared], owner[shared]
            data, starts, ends = words.data.tobytes().translate(_SPACES), words.starts.tolist(), words.ends.tolist()
            before, suffix = [], []
            for a, b, c in zip(anchor.tolist(), low.tolist(), high.tolist()):
                before.append(_spaced(data[starts[b] : ends[a - 1]]) if a > b else b"")
                suffix.append(_spaced(data[starts[a] : ends[c + window - 1]]))
            yield pa.record_batch(
                {
                    "suffix": pa.array(suffix, pa.binary()),
                    "before": pa.array(before, pa.binary()),
                    "doc_id": ids.take(pa.array(at + owner)),
                    "row_key": keys.take(pa.array(at + owner)),
                    "start": low - words.first[owner],
                }
            )


class _Repeats:
    """Rows that tell repeated windows: runs of them, or single windows still to be compared with other tasks."""

    def __init__(self) -> None:
        self.rows: list[tuple] = []

    def add(self, owner: tuple, start: int, length: int, text: bytes | None = None) -> None:
        self.rows.append((*owner, start, length, text))

    def batch(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [()] * 5
        self.rows = []
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary())
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "row_key", "start", "windows", "open_window"])


def _add_runs(places: list[tuple[tuple, int]], out: _Repeats) -> None:
    """Report places, joining neighbouring words of one document."""
    places.sort()
    begin = 0
    for i, (owner, start) in enumerate(places):
        if i + 1 == len(places) or places[i + 1] != (owner, start + 1):
            out.add(owner, places[begin][1], i + 1 - begin)
            begin = i + 1


def _read_subtree(texts: dict[bytes, set[tuple[tuple, int]]], window: int, shared: bool, out: _Repeats) -> None:
    """Report all but the earliest place of every node that is at least ``window`` words deep.

    ``texts``: the text around an anchor, with its places (owner, start). A text
    enters the tree once, at its earliest place; at all others it is a repeat.
    ``shared``: other tasks may hold a part of this subtree.
    """
    leaves = []
    for text, places in texts.items():
        ends = list(accumulate([len(word) + 1 for word in text[:-1].split(b" ")]))
        count = len(ends) - window + 1
        earliest = min(places)
        for owner, start in places:
            if (owner, start) != earliest:
                out.add(owner, start, count)
        if shared or len(texts) > 1:
            owner, start = earliest
            begins = [0, *ends[: count - 1]]
            leaves += [(text[a:], b - a, (owner, start + i)) for i, (a, b) in enumerate(zip(begins, ends[window - 1 :]))]
    leaves.sort(key=itemgetter(0))
    repeats, at = [], 0
    while at < len(leaves):
        suffix, depth, earliest = leaves[at]
        node = suffix[:depth]
        at += 1
        while at < len(leaves) and leaves[at][0].startswith(node):
            place = leaves[at][2]
            repeats.append(max(place, earliest))
            earliest = min(place, earliest)
            at += 1
        if shared:
            out.add(*earliest, 1, node)
    _add_runs(repeats, out)


def _repeat_rows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Find the repeats in one sorted range of suffixes, one subtree after the other."""
    out, texts, prefix, opening = _Repeats(), {}, b"", True
    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("before", "suffix", "doc_id", "row_key", "start")]
        for before, suffix, doc_id, row_key, start in zip(*columns):
            if not texts or not suffix.startswith(prefix):
                if texts:
                    _read_subtree(texts, window, opening, out)
                    opening = False
                texts, prefix = {}, b" ".join(suffix.split(b" ", PREFIX_WORDS)[:PREFIX_WORDS]) + b" "
            texts.setdefault(before + suffix, set()).add(((doc_id, row_key), start))
        if len(out.rows) > 20_000:
            yield out.batch()
    if texts:
        _read_subtree(texts, window, True, out)
    yield out.batch()


def _without_ranges(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rest = batch.drop_columns(["__ranges"])
        texts, ranges = batch.column("text").to_pylist(), batch.column("__ranges").to_pylist()
        kept_texts, totals, removed = [], [], []
        for text, found in zip(texts, ranges):
            words = (text or "").encode().split()
            if found:
                gone = np.zeros(len(words) + 1, np.int64)
                for r in found:
                    gone[r["start"]] += 1
                    gone[min(len(words), r["start"] + r["windows"] + window - 1)] -= 1
                kept = [w for w, g in zip(words, np.cumsum(gone).tolist()) if not g]
            else:
                kept = words
            kept_texts.append(b" ".join(kept).decode())
            totals.append(len(words))
            removed.append(len(words) - len(kept))
        yield pa.record_batch(
            [*rest.columns, pa.array(kept_texts, pa.string()), pa.array(totals, pa.int64()), pa.array(removed, pa.int64())],
            [*rest.schema.names, "kept_text", "n_words", "n_removed"],
        )


def repeated_windows(docs: DataFrame, window: int = 20) -> DataFrame:
    """Ranges of windows that occur earlier: (row_key, start, windows), in word positions of the document.

    A window occurs earlier when the same words start in a document with a
    smaller id, or in the same document at an earlier word. Documents that share
    an id are ordered by a hash of their text.
    """
    # Anchors travel with the document id, which compresses well. Documents that share an id share their marks, which only keeps more anchors.
    place = F.coalesce("doc_id", F.xxhash64("text"))
    kept = docs.select(F.coalesce("doc_id", F.lit(-(2**63))).alias("doc_id"), "text", _row_key().alias("row_key"), place.alias("place"))
    prefixes = kept.select("text", "place").mapInArrow(lambda b: _prefix_rows(b, window), "prefix long, place long")
    shared = (
        prefixes.repartitionByRange("prefix", "place")
        .sortWithinPartitions("prefix")
        .mapInArrow(_shared_prefixes, "prefix long, place long")
        .groupBy("place")
        .agg(F.collect_set("prefix").alias("prefixes"))
    )
    suffixes = kept.join(shared, "place").mapInArrow(
        lambda b: _suffix_rows(b, window),
        "suffix binary, before binary, doc_id long, row_key long, start long",
    )
    return (
        suffixes.repartitionByRange("suffix", "doc_id", "row_key", "start")
        .sortWithinPartitions("suffix")
        .mapInArrow(lambda b: _repeat_rows(b, window), "doc_id long, row_key long, start long, windows int, open_window binary")
    )


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Add kept_text, n_words and n_removed to ``docs`` (doc_id, text, ...).

    Every word covered by a window of ``window`` words that also starts earlier
    in the corpus is removed; kept words are joined by one space. Windows are
    judged on the input, so removing one passage never hides another. A null or
    empty text has no words and an empty kept_text; texts shorter than a window
    stay whole; rows repeated in full count as one document, and a null doc_id
    as the smallest. Further columns pass through; columns that already have one
    of the new names are replaced.
    """
    docs = docs.drop("kept_text", "n_words", "n_removed")
    found = stage(repeated_windows(docs, window), fresh_work_dir(docs.sparkSession, "repeats"))
    # Prefixes at the ends of a task's range: at most one window per task and text is open.
    earliest = F.min(F.struct("doc_id", "row_key", "start")).over(Window.partitionBy("open_window"))
    late = (
        found.where("open_window is not null")
        .withColumn("earliest", earliest)
        .where(F.struct("doc_id", "row_key", "start") > F.col("earliest"))
    )
    ranges = (
        found.where("open_window is null")
        .select("row_key", "start", "windows")
        .unionByName(late.select("row_key", "start", "windows"))
        .groupBy(F.col("row_key").alias("__row_key"))
        .agg(F.collect_list(F.struct("start", "windows")).alias("__ranges"))
    )
    joined = docs.withColumn("__row_key", _row_key()).join(ranges, "__row_key", "left").drop("__row_key")
    schema = schema_with(joined.drop("__ranges"), "kept_text string, n_words long, n_removed long")
    return joined.mapInArrow(lambda b: _without_ranges(b, window), schema)
