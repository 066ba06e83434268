"""A quality score from an additive model with pairwise interactions.

The model is a sum of lookup tables: one per feature and one per chosen pair of
features. Cyclic boosting learns them: each turn fits a tree of one or two
splits on a single feature (or a pair) to what the others leave unexplained and
adds a small part of it to that table. Scoring only looks up bins and adds.
Features come from the text alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.columns import schema_with
from marketlake.llm.words import WHITE, runs_of, split_words, text_slices

TRAINING_ROWS = 20_000
THRESHOLD = 0.3
FEATURES = [
    "log_words", "log_bytes", "mean_word", "long_words", "spaces", "lines_per_word", "capitals", "digits", "sentence_marks", "symbols",
    "beyond_ascii", "controls", "distinct_words", "distinct_runs", "top_word", "words_with_symbol", "capital_words", "distinct_lines", "distinct_symbols",
]

_CLASSES = np.zeros(256, np.int64)
for _class, _bytes in enumerate([range(65, 91), range(48, 58), b".,;:!?'\"()-", range(128, 256), b"\n"], 1):
    _CLASSES[list(_bytes)] = _class
_LETTERS = [*range(97, 123)]
_SYMBOLS = [b for b in range(33, 127) if _CLASSES[b] == 0 and b not in _LETTERS]
_CLASSES[_SYMBOLS] = 6
_CLASSES[[b for b in range(128) if b < 32 and not WHITE[b] or b == 127]] = 7
_CLASSES[[b for b in range(256) if WHITE[b] and b != 10]] = 8


def _distinct(owner: np.ndarray, values: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of each text, and how often its most frequent one occurs."""
    if not len(values):
        return np.zeros(texts), np.zeros(texts)
    order = np.lexsort((values, owner))
    owner, values = owner[order], values[order]
    begins = np.flatnonzero(np.append(True, (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])))
    most = np.zeros(texts)
    np.maximum.at(most, owner[begins], np.diff(np.append(begins, len(values))))
    return np.bincount(owner[begins], minlength=texts), most


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text of a slice. Shares of nothing are 0."""
    words, n = split_words(texts), len(texts)
    counts = words.count().astype(float)
    owner = np.repeat(np.arange(n), words.count())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + n + 1]
    sizes = np.diff(offsets).astype(float)
    row = np.repeat(np.arange(n), np.diff(offsets))
    classes = _CLASSES[words.data]
    kinds = np.bincount(row * 9 + classes, minlength=n * 9).reshape(n, 9).astype(float)
    lengths = (words.ends - words.starts).astype(float)
    share = lambda part, whole: np.divide(part, whole, out=np.zeros(n), where=whole > 0)
    per_word = lambda values: share(np.bincount(owner, values, minlength=n), counts)

    def holds(kind: int) -> np.ndarray:
        seen = np.append(0, np.cumsum(classes == kind))
        return (seen[words.ends] - seen[words.starts]).astype(float)

    distinct, most = _distinct(owner, words.hashes, n)
    runs = runs_of(words.hashes, 3)
    inside = owner[: len(runs)] == owner[2:] if len(runs) else np.zeros(0, bool)
    distinct_runs, _ = _distinct(owner[: len(runs)][inside], runs[inside], n)
    # A line is the sum of its word hashes, so equal lines have equal sums.
    line = np.cumsum(words.data == 10)[words.starts] if len(words.starts) else np.zeros(0, np.int64)
    begins = np.flatnonzero(np.append(True, (line[1:] != line[:-1]) | (owner[1:] != owner[:-1]))) if len(line) else np.zeros(0, np.int64)
    lines = np.add.reduceat(words.hashes, begins) if len(begins) else np.zeros(0, np.uint64)
    distinct_lines, _ = _distinct(owner[begins], lines, n)
    symbol = np.flatnonzero(classes == 6)
    distinct_symbols, _ = _distinct(row[symbol], words.data[symbol], n)
    return np.column_stack(
        [
            np.log1p(counts), np.log1p(sizes), per_word(lengths), per_word(lengths > 20), share(kinds[:, 5] + kinds[:, 8], sizes), share(kinds[:, 5], counts),
            share(kinds[:, 1], sizes), share(kinds[:, 2], sizes), share(kinds[:, 3], counts), share(kinds[:, 6], sizes), share(kinds[:, 4], sizes),
            share(kinds[:, 7], sizes), share(distinct, counts), share(distinct_runs, counts - 2), share(most, counts), per_word(holds(6) > 0),
            per_word(holds(1) >= 2), share(distinct_lines, np.bincount(owner[begins], minlength=n).astype(float)), distinct_symbols,
        ]
    )


def _best_split(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best cut of a row of bins."""
    g, w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    total_g, total_w = gradient.sum(), weight.sum()
    if not len(g):
        return 0.0, 0
    gain = g**2 / (w + 1) + (total_g - g) ** 2 / (total_w - w + 1) - total_g**2 / (total_w + 1)
    return float(gain.max()), int(gain.argmax()) + 1


def _shallow_tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A tree of up to two splits over bins, as one value per bin."""
    cuts = {0, len(gradient)}
    for _ in range(2):
        bounds = sorted(cuts)
        gain, cut = max((lambda s: (s[0], a + s[1]))(_best_split(gradient[a:b], weight[a:b])) for a, b in zip(bounds, bounds[1:]))
        if gain > 0:
            cuts.add(cut)
    bounds = sorted(cuts)
    return np.concatenate([np.full(b - a, gradient[a:b].sum() / (weight[a:b].sum() + 1)) for a, b in zip(bounds, bounds[1:])])


@dataclass
class AdditiveModel:
    """Bin edges per feature, lookup tables per feature and per pair of coarse bins."""

    intercept: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    coarse_edges: list[np.ndarray]
    pairs: list[tuple[int, int, np.ndarray]]

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row."""
        total = np.full(len(features), self.intercept)
        for i, (edges, table) in enumerate(zip(self.edges, self.tables)):
            total += table[np.searchsorted(edges, features[:, i], "right")]
        for i, j, table in self.pairs:
            bins = [np.searchsorted(self.coarse_edges[k], features[:, k], "right") for k in (i, j)]
            total += table[bins[0], bins[1]]
        return 1 / (1 + np.exp(-total))


def _quantile_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Cuts at the distinct quantiles, and one half-way between the last of them and the largest value."""
    points = np.unique(np.quantile(values, np.linspace(0, 1, bins + 1), method="nearest"))
    return np.append(points[1:-1], points[-2:].mean()) if len(points) > 1 else points[:0]


def fit(features: np.ndarray, labels: np.ndarray, turns: int = 150, pair_turns: int = 60, pairs: int = 8, rate: float = 0.15) -> AdditiveModel:
    """Boost the feature tables in turn, then those of the pairs that explain most of the rest. Without both labels, the score is constant."""
    mean = (labels.sum() + 0.5) / (len(labels) + 1)
    model = AdditiveModel(float(np.log(mean / (1 - mean))), [], [], [], [])
    if len(np.unique(labels)) < 2:
        return model
    width = features.shape[1]
    model.edges = [_quantile_edges(features[:, i], 64) for i in range(width)]
    model.coarse_edges = [_quantile_edges(features[:, i], 8) for i in range(width)]
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    bins = [np.searchsorted(e, features[:, i], "right") for i, e in enumerate(model.edges)]
    coarse = [np.searchsorted(e, features[:, i], "right") for i, e in enumerate(model.coarse_edges)]
    total = np.full(len(labels), model.intercept)

    def sums(place: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return np.bincount(place, labels - chance, minlength=size), np.bincount(place, chance * (1 - chance), minlength=size)

    for _ in range(turns):
        for i, table in enumerate(model.tables):
            step = rate * _shallow_tree(*sums(bins[i], len(table)))
            table += step
            total += step[bins[i]]

    def quadrants(i: int, j: int) -> tuple[float, np.ndarray]:
        """One split on each feature: the gain and the values of a table of coarse bins."""
        shape = len(model.coarse_edges[i]) + 1, len(model.coarse_edges[j]) + 1
        gradient, weight = (s.reshape(shape) for s in sums(coarse[i] * shape[1] + coarse[j], shape[0] * shape[1]))
        best, values = 0.0, np.zeros(shape)
        for a in range(1, shape[0]):
            for b in range(1, shape[1]):
                parts = [(slice(x, y), slice(u, v)) for x, y in ((0, a), (a, None)) for u, v in ((0, b), (b, None))]
                gain = sum(gradient[p].sum() ** 2 / (weight[p].sum() + 1) for p in parts)
                if gain > best:
                    best, values = gain, np.zeros(shape)
                    for p in parts:
                        values[p] = gradient[p].sum() / (weight[p].sum() + 1)
        return best, values

    ranked = sorted(combinations(range(width), 2), key=lambda p: -quadrants(*p)[0])[:pairs]
    model.pairs = [(i, j, np.zeros((len(model.coarse_edges[i]) + 1, len(model.coarse_edges[j]) + 1))) for i, j in ranked]
    for _ in range(pair_turns):
        for i, j, table in model.pairs:
            step = rate * quadrants(i, j)[1]
            table += step
            total += step[coarse[i], coarse[j]]
    return model


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, to, texts in text_slices(batch.column("text")):
            rows = [pa.array(row, pa.float64()) for row in text_features(texts)]
            values = pa.ListArray.from_arrays(pa.array(np.arange(to - at + 1) * len(FEATURES), pa.int32()), pa.concat_arrays(rows))
            yield pa.record_batch({"features": values, "label": batch.column("label").slice(at, to - at)})


def train_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> AdditiveModel:
    """Fit on at most ``max_rows`` labelled documents, chosen by a hash of their id.

    ``labels`` has (doc_id, quality); null labels and ids are left out. Only the
    bounded table of numeric features reaches the driver.
    """
    chosen = (
        labels.where("quality is not null and doc_id is not null")
        .groupBy("doc_id")
        .agg(F.max("quality").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").mapInArrow(_feature_rows, "features array<double>, label int").toArrow()
    features = rows["features"].combine_chunks()
    values = features.flatten().to_numpy() if len(rows) else np.zeros(0)
    values, marks = values.reshape(-1, len(FEATURES)), rows["label"].to_numpy().astype(float)
    # Sums of doubles depend on their order, which a join doesn't fix.
    order = np.lexsort((marks, *values.T))
    return fit(values[order], marks[order])


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add score (0 to 1, higher: better) and predicted (1 from ``THRESHOLD`` on) to ``docs``.

    Null texts score as empty ones. Existing columns of these names are replaced.
    """
    docs = docs.drop("score", "predicted")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [model.score(text_features(texts)) for _, _, texts in text_slices(batch.column("text"))]
            score = np.concatenate([np.zeros(0), *parts])
            columns = [*batch.columns, pa.array(score), pa.array((score >= THRESHOLD).astype(np.int32))]
            yield pa.record_batch(columns, [*batch.schema.names, "score", "predicted"])

    return docs.mapInArrow(scored, schema_with(docs, "score double, predicted int"))
