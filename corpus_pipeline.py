"""Prepare a training corpus: filter, deduplicate, mix and tokenize documents.

Every stage takes (spark, docs, data_dir) and returns a table, which is written
and read again as the next stage's documents. ``data_dir`` holds the labels that
the quality model learns from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import bpe, quality_gam
from marketlake.llm.mixing import WORD, mix_sources
from marketlake.llm.queries import tokenizer_description
from marketlake.llm.repeated_passages import remove_repeated_passages
from marketlake.llm.shingle_join import near_duplicate_groups
from marketlake.session import configure, fresh_work_dir
from marketlake.sources.tables import stage, table_path


DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _packed(docs: DataFrame) -> DataFrame:
    """Further columns of ``docs`` in one struct, so that no computed column can replace them."""
    extra = [F.col(f"`{c}`") for c in docs.columns if c not in DOCUMENT_COLUMNS]
    return docs.select(*(c for c in docs.columns if c in DOCUMENT_COLUMNS), F.struct(*extra).alias("__extra")) if extra else docs


def _unpacked(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.select(*(c if c in DOCUMENT_COLUMNS else F.col("__extra").getField(c).alias(c) for c in columns))


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality model rejects."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    model = quality_gam.train_quality_model(docs, labels)
    return _unpacked(quality_gam.score_quality(_packed(docs), model).where("predicted = 1"), docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group.

    Documents are told apart by id and text, so different texts may share an id
    or have none. Rows that repeat both are one document.
    """
    keyed = docs.withColumn("__row", F.xxhash64("doc_id", "text"))
    groups = near_duplicate_groups(keyed.select(F.col("__row").alias("doc_id"), "text")).select(F.col("doc_id").alias("__row"), "component_id")
    smallest = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__row"))
    kept = groups.join(keyed.select("__row", "doc_id").distinct(), "__row").groupBy("component_id").agg(smallest.alias("kept")).select("kept.__row")
    return keyed.join(kept, "__row", "left_semi").dropDuplicates(["__row"]).drop("__row")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that occur earlier; documents of nothing else go. Texts without such passages stay as they are."""
    cut = remove_repeated_passages(_packed(docs)).where("n_removed = 0 or n_removed < n_words")
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    return _unpacked(cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")), docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat, keep or drop documents so that every source meets its target; the last one taken of a source is cut to fit."""
    mixed = mix_sources(_packed(docs))
    epochs = F.floor(F.col("taken") / F.greatest("size", F.lit(1)))
    parts = F.concat(F.array_repeat("size", epochs.cast("int")), F.array(F.col("taken") - epochs * F.col("size")))
    rows = mixed.withColumn("part", F.explode(parts)).where("part > 0")
    leading = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), 1, F.col("part").cast("int")), " ")
    text = F.when(F.col("part") < F.col("size"), leading).otherwise(F.col("text"))
    return _unpacked(rows.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")), docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document."""
    encoded = bpe.encode_texts(docs, tokenizer_description())
    return encoded.select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("n-gram Jaccard join", keep_one_of_near_duplicates),
    ("substring dedup", cut_repeated_passages),
    ("mixing sources to target weights", mix_to_weights),
    ("BPE encoding and decoding", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    configure(spark)
    work = fresh_work_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for number, (_, apply) in enumerate(STAGES, 1):
        docs = stage(apply(spark, docs, data_dir), f"{work}/{number}")
    return docs
