"""Find benchmark items in documents with a prefix-filtered join of word shingles.

An item counts as leaked where a window of its words stands in a document. All
shingles of a window must then stand there too, so looking for one is enough: the
rarest. Three steps follow, all of them built-in functions:

1. Count how often each shingle of the benchmark occurs in all documents. Windows
   with a shingle that never occurs are done.
2. Join the documents' shingles to the rarest one of each window. Its place in the
   window gives the place where the window would begin and end.
3. Compare the words there with the window, one by one.

The benchmark's side is sent to the documents in blocks of a fixed number of rows,
so texts are never shuffled and a larger benchmark takes more passes, not more memory.
"""

from __future__ import annotations

from functools import reduce
from math import ceil
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.session import fresh_work_dir
from marketlake.sources.tables import stage

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW_WORDS = 10
SHINGLE_WORDS = 3
BLOCK_ROWS = 200_000


def folded_words(text: str) -> Column:
    """Words of a text: runs of digits, letters and other characters beyond ASCII, with A-Z in lower case."""
    column = F.col(text)
    plain = F.octet_length(column) == F.char_length(column)
    # lower() is faster but changes letters beyond ASCII.
    lowered = F.when(plain, F.lower(column)).otherwise(F.translate(column, ascii_uppercase, ascii_lowercase))
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), BETWEEN_WORDS), "")


def _shingled(rows: DataFrame, width: int) -> DataFrame:
    """One row per word of ``words``, with its position and the hash of the ``width`` words that begin there."""
    words = [F.get("words", F.col("position") + i) for i in range(1, width)]
    # The plain form of posexplode would split every text twice, to skip empty ones first.
    return rows.select("*", F.posexplode_outer("words").alias("position", "word")).withColumn("shingle", F.xxhash64("word", *words)).drop("word")


def _in_blocks(table: DataFrame, key: str, block_rows: int) -> list[DataFrame]:
    """Cut a written table into blocks of about ``block_rows`` rows."""
    blocks = max(1, ceil(table.count() / block_rows))
    return [table.where(F.pmod(F.xxhash64(key), F.lit(blocks)) == i) for i in range(blocks)]


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def rarest_shingles(docs: DataFrame, items: DataFrame, width: int, window_words: int, block_rows: int) -> DataFrame:
    """Windows (item_id, window, shingle, offset) of items (item_id, words) that may occur in docs (words)."""
    work = fresh_work_dir(items.sparkSession, "decontamination")
    places = stage(_shingled(items, width).where(F.col("position") <= F.size("words") - width), f"{work}/places")
    searched = stage(places.select("shingle").distinct(), f"{work}/searched")
    found = _shingled(docs.select("words"), width).select("shingle")
    counts = _union([found.join(F.broadcast(block), "shingle").groupBy("shingle").count() for block in _in_blocks(searched, "shingle", block_rows)])
    length = F.least(F.size("words"), F.lit(window_words))
    # A window holds all shingles from its first word to the last one that ends in it.
    ahead = Window.partitionBy("item_id", "words").orderBy("position").rowsBetween(Window.currentRow, window_words - width)
    rarest = F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "shingle", F.col("position").alias("place"))).over(ahead)
    windows = places.join(stage(counts, f"{work}/counts"), "shingle", "left").withColumn("rarest", rarest)
    return windows.where((F.col("position") + length <= F.size("words")) & (F.col("rarest.count") > 0)).select(
        "item_id",
        F.slice("words", F.col("position") + 1, length).alias("window"),
        F.col("rarest.shingle").alias("shingle"),
        (F.col("rarest.place") - F.col("position")).alias("offset"),
    )


def find_items(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Every place where a window of an item stands in a document: (doc_id, text_key, item_id, start, length), in words.

    ``docs`` has doc_id and text, ``items`` item_id and text. A window is
    ``window_words`` consecutive words of an item, or all words of a shorter one.
    text_key tells texts with the same doc_id apart; repeated rows give one row here.
    """
    docs = docs.select("doc_id", text_key().alias("text_key"), folded_words("text").alias("words"))
    work = fresh_work_dir(docs.sparkSession, "benchmark")
    items = stage(items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), folded_words("text").alias("words")).distinct(), f"{work}/items")
    # Items of one or two words have no full shingle; they are looked up by all their words.
    widths = [row[0] for row in items.where(F.size("words") > 0).select(F.least(F.size("words"), F.lit(SHINGLE_WORDS))).distinct().collect()]
    places = []
    for width in sorted(widths) or [SHINGLE_WORDS]:
        own = items.where(F.least(F.size("words"), F.lit(SHINGLE_WORDS)) == width)
        windows = stage(rarest_shingles(docs, own, width, window_words, block_rows), f"{work}/windows-{width}")
        for block in _in_blocks(windows, "window", block_rows):
            start, length = F.col("position") - F.col("offset"), F.size("window")
            fits = (start >= 0) & (start + length <= F.size("words"))
            same = F.slice("words", F.greatest(start, F.lit(0)) + 1, length) == F.col("window")
            found = _shingled(docs, width).join(F.broadcast(block), "shingle").where(fits & same)
            places.append(found.select("doc_id", "text_key", "item_id", start.alias("start"), length.alias("length")))
    return _union(places).distinct()


def text_key() -> Column:
    return F.xxhash64("text")


def mark_contaminated(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add n_words, n_hit, item_ids and contaminated to ``docs`` (doc_id, text, ...).

    n_hit counts the words that lie in an occurrence of any window of an item, and
    item_ids lists the items with such windows, sorted as strings (an item without an
    id as an empty one). A null or empty text has no words and no items; items
    without words are found nowhere. Repeated rows get the same result each.
    Existing columns with a new name are replaced.
    """
    docs = docs.drop("n_words", "n_hit", "item_ids", "contaminated")
    places = stage(find_items(docs, items, window_words, block_rows), fresh_work_dir(docs.sparkSession, "benchmark-places"))
    document = ["doc_id", "text_key"]
    end = F.col("start") + F.col("length")
    earlier = Window.partitionBy(*document).orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest(F.lit(0), end - F.greatest("start", F.coalesce(F.max(end).over(earlier), F.lit(0))))
    hits = places.select(*document, "start", "length").distinct().withColumn("new", covered).groupBy(*document).agg(F.sum("new").alias("hits"))
    found = places.groupBy(*document).agg(F.sort_array(F.collect_set("item_id")).alias("found"))
    result = F.struct("hits", "found", hits["doc_id"], hits["text_key"]).alias("__leak")
    results = hits.join(found, [hits[c].eqNullSafe(found[c]) for c in document]).select(result)
    # What is needed of the text is worked out first, so the join moves the text only where it is asked for.
    marked = docs.withColumn("__own", F.struct(text_key().alias("text_key"), F.size(folded_words("text")).cast("long").alias("n_words")))
    same = F.col("doc_id").eqNullSafe(F.col("__leak.doc_id")) & (F.col("__own.text_key") == F.col("__leak.text_key"))
    return marked.join(results, same, "left").select(
        *docs.columns,
        F.col("__own.n_words").alias("n_words"),
        F.coalesce("__leak.hits", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("__leak.found", F.array().cast("array<string>")).alias("item_ids"),
        F.col("__leak").isNotNull().alias("contaminated"),
    )
