"""One entry point per training-data job, each ``(spark, data_dir) -> DataFrame`` over the whole tables of a data folder."""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import bpe, quality_gam, topk_search
from marketlake.llm.chat_perspectives import rotate_perspectives
from marketlake.llm.dataset_manifest import digest, folded, prove_rows, row_digest, siblings
from marketlake.llm.decontamination import mark_contaminated
from marketlake.llm.embedding_dedup import near_duplicate_vectors
from marketlake.llm.html_content import extract_main_text
from marketlake.llm.mixing import mix_sources
from marketlake.llm.repeated_passages import remove_repeated_passages
from marketlake.llm.shingle_join import near_duplicate_groups
from marketlake.llm.token_alignment import Tokenizers, add_pair_counts, align_tokens
from marketlake.llm.warc_derivatives import derive_records, responses_from_pages
from marketlake.session import configure, fresh_work_dir
from marketlake.sources.tables import stage, table_path

TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
QUERY_STEP = 50
VECTOR_SCALE = 256
HELD_OUT_FOLDS = 5
TAMPERED_STEP = 5


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(table_path(data_dir, name))


def tokenizer_description() -> str:
    """The word-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return bpe.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vector: number of near duplicates, their component and whether the vector stands for it."""
    return near_duplicate_vectors(_table(spark, data_dir, "embeddings"))


def passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words removed because their passage occurs earlier, and a digest of what is kept."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def warc_derivatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link metadata and plain-text conversion records of every page."""
    return derive_records(responses_from_pages(_table(spark, data_dir, "pages")))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: number of tokens and digests of its token ids and of what they decode to."""
    encoded = bpe.encode_texts(_table(spark, data_dir, "documents").select("doc_id", "text"), tokenizer_description())
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its size in words, its source's size and target, and the words that the mix takes."""
    return mix_sources(_table(spark, data_dir, "documents").select("doc_id", "text", "source")).drop("text")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches by inner product of whole-number vectors, for every fiftieth vec_id."""
    rows = _table(spark, data_dir, "embeddings").where(topk_search.usable("embedding"))
    vectors = rows.select("vec_id", topk_search.quantized("embedding", VECTOR_SCALE).alias("vector"))
    return topk_search.top_k(vectors.where(F.col("vec_id") % QUERY_STEP == 0), vectors, k=5)


def dialogue_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dialogue rendered once per participant, with the spans to learn."""
    return rotate_perspectives(_table(spark, data_dir, "conversations"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = extract_main_text(_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def _one_in(n: int) -> Column:
    """True for about one in ``n`` documents, by a checksum of doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % n == 0, F.lit(False))


def _held_out() -> Column:
    return _one_in(HELD_OUT_FOLDS)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: quality score and prediction of a model that never saw the held-out fifth."""
    docs, labels = (_table(spark, data_dir, name) for name in ("documents", "labels"))
    model = quality_gam.train_quality_model(docs, labels.where(~_held_out()))
    scored = quality_gam.score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", _held_out().alias("held_out"), "score", "predicted")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: size of its shingle set and the near-duplicate group it belongs to."""
    return near_duplicate_groups(_table(spark, data_dir, "documents"))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how the tokens of two tokenizers overlap and how common their pairs are in all documents."""
    tokenizers = Tokenizers.read(*(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_LEVEL_FILE, PIECE_FILE)))
    aligned = align_tokens(_table(spark, data_dir, "documents").select("doc_id", "text"), tokenizers)
    groups = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = aligned.withColumn("groups_sha256", groups).drop("text", "groups")
    counted = add_pair_counts(stage(aligned, fresh_work_dir(spark, "aligned")))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def manifest_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its proof in the dataset's manifest, checked against a leaf that is altered for every fifth one."""
    docs = _table(spark, data_dir, "documents")

    def leaf(text: Column) -> Column:
        return row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    lowered = F.translate("text", ascii_uppercase, ascii_lowercase)
    given = F.when(_one_in(TAMPERED_STEP), leaf(lowered)).alias("given")
    proved = prove_rows(docs.select("doc_id", "source", leaf(F.col("text")).alias("leaf"), given))
    checked = proved.withColumn("folded_root", folded(F.coalesce("given", "leaf"), F.col("path")))
    proof = digest(siblings(F.col("path"))).alias("proof_sha256")
    return checked.select("doc_id", "leaf", "subroot", "root", proof, "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, those that stand in windows of benchmark items, and which items these are."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    marked = mark_contaminated(docs, _table(spark, data_dir, "benchmark"))
    items = F.size("item_ids").cast("long").alias("n_items")
    return marked.select("doc_id", "n_words", "n_hit", items, F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")
