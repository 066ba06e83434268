"""BPE encoding and decoding with a minimal acyclic transducer for frequent words.

Most words between white space are few distinct ones, and no token spans white
space. The token ids of frequent words are computed once and compiled into a
minimal automaton that shares prefixes and suffixes; adding up the numbers on
its arcs turns a word into its place in a table of ids. The automaton is one
file that every worker maps into memory. Words that it doesn't hold are merged
exactly, pair by pair in rank order. Both are done for all new words of a few
megabytes of text at once.

The tokenizer file is read for its vocabulary, merges and special tokens. It
must split words as lower-case pieces with an end-of-word suffix do: NFC, lower
case, and pieces of letters, single digits, contractions or other characters.
"""

from __future__ import annotations

import json
import os
import tempfile
import unicodedata
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.columns import schema_with
from marketlake.llm.words import text_slices

LEXICON_WORDS = 262_144
LEXICON_WORD_BYTES = 100
REMEMBERED_WORDS = 500_000
LONG_PIECE = 100
NO_RANK = np.iinfo(np.int32).max
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")


def _byte_letters() -> str:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return "".join(chr(b if b in plain else next(spare)) for b in range(256))


BYTE_LETTERS = _byte_letters()


class Bpe:
    """Vocabulary and merge ranks of a tokenizer file."""

    def __init__(self, description: str) -> None:
        read = json.loads(description)
        model = read["model"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.ids: dict[str, int] = model["vocab"]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        keys = np.array([self._pair(self.ids[a], self.ids[b]) for a, b in self.ranks], np.int64)
        order = np.argsort(keys)
        self._pairs, self._pair_ranks = keys[order], order.astype(np.int32)
        self._merged = np.array([self.ids[a + b] for a, b in self.ranks], np.int32)
        self._bytes = np.array([[self.ids[letter + end] for letter in BYTE_LETTERS] for end in ("", self.suffix)], np.int32)
        self.special = {t["content"]: t["id"] for t in read["added_tokens"]}
        self.tokens = {i: t for t, i in (self.ids | self.special).items()}
        self._special = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))) if self.special else None

    def pieces(self, text: str) -> list[str]:
        """The pieces that merges stay within, in order; special tokens stand as they are."""
        if text.isascii() and text.isalpha():
            return [text.lower()]
        if not self._special or not self._special.search(text):
            return self._plain_pieces(text)
        found, at = [], 0
        for token in self._special.finditer(text):
            found += [*self._plain_pieces(text[at : token.start()]), token[0]]
            at = token.end()
        return found + self._plain_pieces(text[at:])

    @staticmethod
    def _plain_pieces(text: str) -> list[str]:
        if text.isascii():
            return PIECE.findall(text.lower())
        # Capital sigma is lowered without regard to its place in the word.
        return PIECE.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    @staticmethod
    def _pair(a, b):
        return a * (1 << 31) + b

    def _rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        keys = self._pair(a.astype(np.int64), b)
        at = np.minimum(np.searchsorted(self._pairs, keys), len(self._pairs) - 1)
        return np.where(self._pairs[at] == keys, self._pair_ranks[at], NO_RANK)

    def merge(self, pieces: list[str]) -> list[bytes]:
        """Token ids of each piece as 32-bit numbers: the lowest-ranked pair merges first, the left one of equals."""
        found = [b""] * len(pieces)
        by_size: dict[int, list[int]] = {}
        encoded = [piece.encode() for piece in pieces]
        for i, own in enumerate(encoded):
            if pieces[i] in self.special:
                found[i] = array("i", [self.special[pieces[i]]]).tobytes()
            elif len(own) > LONG_PIECE:
                letters = [BYTE_LETTERS[b] for b in own]
                found[i] = array("i", self._merge_long([*letters[:-1], letters[-1] + self.suffix])).tobytes()
            else:
                by_size.setdefault(len(own).bit_length(), []).append(i)
        for places in by_size.values():
            for i, ids in zip(places, self._merge_rows([encoded[i] for i in places])):
                found[i] = ids
        return found

    def _merge_rows(self, pieces: list[bytes]) -> list[bytes]:
        """The same for short pieces of similar size, one pair of every piece at a time."""
        sizes = np.array(list(map(len, pieces)))
        columns = np.arange(sizes.max() + 1)
        # One column stays free, so that every part has a neighbour.
        parts = np.full((len(pieces), len(columns)), -1, np.int32)
        data = np.frombuffer(b"".join(pieces), np.uint8)
        parts[columns < sizes[:, None]] = self._bytes[0][data]
        parts[np.arange(len(pieces)), sizes - 1] = self._bytes[1][data[np.cumsum(sizes) - 1]]
        done, open_ = parts.copy(), np.arange(len(pieces))
        ranks = self._rank(parts[:, :-1], parts[:, 1:])
        while len(open_):
            row, at = np.arange(len(open_)), ranks.argmin(1)
            lowest = ranks[row, at]
            going = lowest < NO_RANK
            if not going.all():
                done[open_[~going]] = parts[~going]
                parts, ranks, open_, at, lowest = parts[going], ranks[going], open_[going], at[going], lowest[going]
                row = row[: len(open_)]
            after = columns > at[:, None]
            parts[:, :-1] = np.where(after[:, :-1], parts[:, 1:], parts[:, :-1])
            ranks[:, :-1] = np.where(after[:, :-2], ranks[:, 1:], ranks[:, :-1])
            parts[row, at] = self._merged[lowest]
            # Only the pairs on both sides of the merged part are new.
            ranks[row, at] = self._rank(parts[row, at], parts[row, at + 1])
            left = np.flatnonzero(at)
            ranks[left, at[left] - 1] = self._rank(parts[left, at[left] - 1], parts[left, at[left]])
        return [own[:n].tobytes() for own, n in zip(done, (done >= 0).sum(1).tolist())]

    def _merge_long(self, parts: list[str | None]) -> list[int]:
        """The same with a heap of pairs, for pieces of any length."""
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        ranks = self.ranks
        waiting = [(ranks[pair], i, pair) for i, pair in enumerate(zip(parts, parts[1:])) if pair in ranks]
        heapify(waiting)
        while waiting:
            _, i, pair = heappop(waiting)
            j = after[i]
            if parts[i] != pair[0] or j >= len(parts) or parts[j] != pair[1]:
                continue
            parts[i], parts[j] = pair[0] + pair[1], None
            after[i] = after[j]
            if after[j] < len(parts):
                before[after[j]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < len(parts):
                    pair = (parts[left], parts[right])
                    if pair in ranks:
                        heappush(waiting, (ranks[pair], left, pair))
        return [self.ids[p] for p in parts if p is not None]


class Transducer:
    """A minimal automaton from words to token ids, held as one array of 32-bit numbers.

    The array has the number of states, arcs and words, then for each state where
    its arcs begin and whether a word ends there, for each arc its byte, its
    target and the number of words before it, and at last the ids of each word.
    """

    def __init__(self, values: np.ndarray) -> None:
        states, arcs, words = values[:3].tolist()
        bounds = np.cumsum([3, states + 1, states, arcs, arcs, arcs, words + 1])
        parts = [values[a:b] for a, b in zip(bounds, [*bounds[1:], len(values)])]
        self.begins, self.final, self.bytes, self.targets, self.skipped, self.bounds, self.ids = parts
        # A state's number and a byte name an arc; in this order arcs are sorted.
        self.arcs = np.repeat(np.arange(states, dtype=np.int64) << 8, np.diff(self.begins)) + self.bytes

    @classmethod
    def build(cls, entries: dict[bytes, list[int]]) -> Transducer:
        """Compile words in sorted order, merging each finished state with an equal one."""
        words = sorted(entries)
        known: dict[tuple, int] = {}
        states: list[tuple] = []
        path: list[list] = [[False, []]]  # for each byte of the last word: whether a word ends here, arcs

        def freeze(depth: int) -> None:
            while len(path) > depth:
                final, arcs = path.pop()
                state = (final, tuple(map(tuple, arcs)))
                if state not in known:
                    known[state] = len(states)
                    states.append(state)
                if path:
                    path[-1][1][-1][1] = known[state]

        last = b""
        for word in words:
            shared = len(os.path.commonprefix([last, word]))
            freeze(shared + 1)
            for byte in word[shared:]:
                path[-1][1].append([byte, -1])
                path.append([False, []])
            path[-1][0] = True
            last = word
        freeze(0)

        below: list[int] = []  # words that can still end from a state on; targets come before their sources
        begins, labels, targets, skipped = [0], [], [], []
        for final, arcs in states:
            count = int(final)
            for byte, target in arcs:
                labels.append(byte)
                targets.append(target)
                skipped.append(count)
                count += below[target]
            below.append(count)
            begins.append(len(labels))
        ids = [entries[word] for word in words]
        parts = [[len(states), len(labels), len(words)], begins, [int(s[0]) for s in states], labels, targets, skipped]
        parts += [np.cumsum([0, *map(len, ids)]), [i for own in ids for i in own]]
        return cls(np.concatenate([np.asarray(p, np.int32) for p in parts]))

    def values(self) -> np.ndarray:
        head = np.array([len(self.final), len(self.bytes), len(self.bounds) - 1], np.int32)
        return np.concatenate([head, self.begins, self.final, self.bytes, self.targets, self.skipped, self.bounds, self.ids])

    def find(self, words: list[bytes]) -> list[bytes | None]:
        """Ids of each word as 32-bit numbers, or None if the automaton doesn't hold it. All words follow one arc at a time."""
        sizes = np.array(list(map(len, words)), np.int64)
        data, first = np.frombuffer(b"".join(words), np.uint8), np.cumsum(sizes) - sizes
        states, places = np.full(len(words), len(self.final) - 1), np.zeros(len(words), np.int64)
        open_, depth = np.arange(len(words)), 0
        while len(open_ := open_[sizes[open_] > depth]) and len(self.arcs):
            wanted = (states[open_] << 8) + data[first[open_] + depth]
            at = np.minimum(np.searchsorted(self.arcs, wanted), len(self.arcs) - 1)
            found = self.arcs[at] == wanted
            states[open_[~found]] = -1
            open_, at = open_[found], at[found]
            places[open_] += self.skipped[at]
            states[open_] = self.targets[at]
            depth += 1
        held = (states >= 0) & (self.final[states] > 0)
        begins, ends = (self.bounds[np.where(held, places + i, 0)].tolist() for i in (0, 1))
        return [self.ids[a:b].tobytes() if own else None for own, a, b in zip(held.tolist(), begins, ends)]


def _encoded(bpe: Bpe, words: list[bytes], pieces: dict[str, bytes]) -> list[bytes]:
    """Ids of words between white space, which may hold several pieces; ``pieces`` remembers those merged before."""
    split = [bpe.pieces(word.decode()) for word in words]
    new = list({piece for own in split for piece in own}.difference(pieces))
    pieces.update(zip(new, bpe.merge(new)))
    return [b"".join([pieces[piece] for piece in own]) for own in split]


class _Encoder:
    """Ids and decoded form of each word that a worker has seen, numbered in order of appearance."""

    def __init__(self, bpe: Bpe, lexicon: Transducer) -> None:
        self.bpe, self.lexicon = bpe, lexicon
        self.forget()

    def forget(self) -> None:
        self.places: dict[bytes, int] = {}
        self.ids: list[bytes] = []
        self.decoded: list[str] = []
        self.pieces: dict[str, bytes] = {}

    def learn(self, words: list[bytes]) -> None:
        ids = self.lexicon.find(words)
        unseen = iter(_encoded(self.bpe, [word for word, own in zip(words, ids) if own is None], self.pieces))
        tokens = self.bpe.tokens
        for word, own in zip(words, ids):
            own = next(unseen) if own is None else own
            self.places[word] = len(self.ids)
            self.ids.append(own)
            self.decoded.append(" ".join([tokens[i] for i in memoryview(own).cast("i")]))


@lru_cache(maxsize=2)
def _encoder(description: str, lexicon: str) -> _Encoder:
    """One per worker process, which keeps it from task to task."""
    return _Encoder(Bpe(description), Transducer(np.memmap(SparkFiles.get(lexicon), np.int32, "r")))


def frequent_words(docs: DataFrame, limit: int = LEXICON_WORDS) -> DataFrame:
    """The most frequent words of all texts, counted in full; ties go to the lower word. Very long words are left out."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def report() -> pa.RecordBatch:
            words = pa.record_batch({"word": pa.array(counts.keys(), pa.binary()), "n": pa.array(counts.values(), pa.int64())})
            counts.clear()
            return words

        for batch in batches:
            for _, _, texts in text_slices(batch.column("text")):
                for text in texts.cast(pa.large_binary()).to_pylist():
                    counts.update(text.split())
                if len(counts) > REMEMBERED_WORDS:
                    yield report()
        yield report()

    words = docs.select("text").mapInArrow(counted, "word binary, n long").where(F.octet_length("word") <= LEXICON_WORD_BYTES)
    return words.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(limit).select("word")


def share_lexicon(docs: DataFrame, description: str, limit: int = LEXICON_WORDS) -> str:
    """Compile the frequent words and hand the file to all workers; returns its name."""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = Bpe(description)
        for batch in batches:
            words = batch.column("word")
            ids = [memoryview(own).cast("i").tolist() for own in _encoded(bpe, words.to_pylist(), {})]
            yield pa.record_batch({"word": words, "ids": pa.array(ids, pa.list_(pa.int32()))})

    tasks = docs.sparkSession.sparkContext.defaultParallelism
    rows = frequent_words(docs, limit).repartition(tasks).mapInArrow(encoded, "word binary, ids array<int>").toArrow()
    lexicon = Transducer.build(dict(zip(rows["word"].to_pylist(), rows["ids"].to_pylist())))
    with tempfile.NamedTemporaryFile(prefix="lexicon-", suffix=".bin", delete=False) as file:
        lexicon.values().tofile(file)
    docs.sparkSession.sparkContext.addFile(os.path.realpath(file.name))
    return os.path.basename(file.name)


def read_tokenizer(path: str) -> str:
    """The content of a tokenizer file on the driver, which encoding and decoding take as ``description``."""
    return Path(path).read_text(encoding="utf-8")


def encode_texts(docs: DataFrame, description: str) -> DataFrame:
    """Add token_ids and decoded_text to ``docs`` (text, ...).

    token_ids are those of the whole text, without added special tokens; special
    tokens written in a text count as such. decoded_text is what the ids decode to:
    the tokens, joined by spaces. A null or empty text has no ids and decodes to an
    empty text. Existing columns of these names are replaced.
    """
    docs = docs.drop("token_ids", "decoded_text")
    lexicon = share_lexicon(docs, description)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(description, lexicon)
        for batch in batches:
            for at, to, texts in text_slices(batch.column("text")):
                if len(encoder.ids) > REMEMBERED_WORDS:
                    encoder.forget()
                sizes, ids, decoded = [0], [], []
                split = [text.split() for text in texts.cast(pa.large_binary()).to_pylist()]
                encoder.learn(list(set().union(*split).difference(encoder.places)))
                for words in split:
                    places = [encoder.places[word] for word in words]
                    ids.append(b"".join(map(encoder.ids.__getitem__, places)))
                    sizes.append(len(ids[-1]) // 4)
                    decoded.append(" ".join(filter(None, map(encoder.decoded.__getitem__, places))))
                columns = [pa.ListArray.from_arrays(np.cumsum(sizes, dtype=np.int32), np.frombuffer(b"".join(ids), np.int32)), pa.array(decoded, pa.string())]
                yield pa.record_batch([*batch.slice(at, to - at).columns, *columns], [*batch.schema.names, "token_ids", "decoded_text"])

    return docs.mapInArrow(encoded, schema_with(docs, "token_ids array<int>, decoded_text string"))


def decode_ids(rows: DataFrame, description: str, column: str = "token_ids") -> DataFrame:
    """Add decoded_text, the tokens of ``column`` joined by spaces, special ones included. Null ids decode to an empty text, unknown ones to nothing."""
    rows = rows.drop("decoded_text")

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = Bpe(description).tokens
        for batch in batches:
            texts = [" ".join([tokens[i] for i in ids or () if i in tokens]) for ids in batch.column(column).to_pylist()]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded_text"])

    return rows.mapInArrow(decoded, schema_with(rows, "decoded_text string"))
