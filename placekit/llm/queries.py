"""Ready-made corpus jobs over a folder of stored tables.

Every function takes (spark, folder), where folder holds the tables that the job reads (documents.parquet,
labels.parquet, benchmark.parquet or embeddings.parquet), and returns the job's result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placekit.llm.decontamination import benchmark_overlap
from placekit.llm.language_model import score_texts
from placekit.llm.license_scan import scan_licenses
from placekit.llm.line_dedup import without_repeated_lines
from placekit.llm.near_duplicates import near_duplicates
from placekit.llm.ngram_join import similar_texts
from placekit.llm.passage_dedup import without_repeated_passages
from placekit.llm.quality_rules import judge_quality
from placekit.llm.source_mixing import mix_sources
from placekit.llm.token_counts import count_section_tokens
from placekit.llm.toxicity import fit_toxicity, score_toxicity
from placekit.llm.vector_codes import encode_vectors
from placekit.session import parquet_store
from placekit.sources.tables import read_table


def _fold(folds: int) -> Column:
    """A document's fold, from 0: which documents a model learns from and which test it."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles, and the one of each to keep."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, percent=85)


def section_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document; TOKENIZER_DIR names the folder with the rank file."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return count_section_tokens(read_table(spark, folder, "documents"), ranks)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether to keep it.

    Very short and very repetitive documents fail outright; learned rules judge the others.
    """
    judged = judge_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & F.col("good")).alias("kept"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without later copies of three-line passages."""
    return without_repeated_lines(read_table(spark, folder, "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats ten-word passages of the benchmark."""
    found = benchmark_overlap(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    n_hit = F.size("hit_words").cast("long")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def mixed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus drawn anew with its sources as even as at most two passes over each allow."""
    return mix_sources(read_table(spark, folder, "documents"), repeats=2.0)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two folds in three."""
    docs, fold = read_table(spark, folder, "documents"), _fold(3)
    model = fit_toxicity(docs, read_table(spark, folder, "labels").where(fold != 1))
    return score_toxicity(docs, model).select(
        "doc_id", (fold == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"),
        "passages")


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document are in repeated 35-word passages, and a digest of the rest."""
    kept = without_repeated_passages(read_table(spark, folder, "documents"), window_words=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document names or quotes."""
    found = scan_licenses(read_table(spark, folder, "documents"))
    first = F.expr("transform(phrases, p -> p.first_word)")

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    phrase_labels, notice_labels = F.col("phrases.label"), F.col("notices.label")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(first).alias("first_word"),
        F.array_max(first).alias("last_word"), joined(phrase_labels).alias("base_labels"),
        joined(F.concat(phrase_labels, notice_labels)).alias("labels"),
        F.least(F.lit(1.0), F.coalesce(F.array_max(F.concat("phrases.covered", "notices.covered")), F.lit(0.0)))
        .alias("score"), "notices")


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of every document under a model of six folds in seven."""
    docs, fold = read_table(spark, folder, "documents"), _fold(7)
    return score_texts(docs, docs.where(fold != 2)).select(
        "doc_id", (fold == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens",
        F.col("unigram_score").alias("base_score"), "score")


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """An eight-part code of every vector, and how much the codes of all vectors with its label leave out."""
    store = parquet_store(spark, "compressed-vectors")
    codes, codebooks = encode_vectors(read_table(spark, folder, "embeddings").select("vec_id", "embedding", "label"))
    codes = store(codes)
    by_label = store(codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error")))
    entries = ",".join(map(str, codebooks.ravel().tolist()))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("same")), "left").select(
        "vec_id", F.array_join(F.transform("code", lambda i: F.lpad(F.lower(F.hex(i)), 2, "0")), "").alias("code"),
        "error", "label_error", F.sha2(F.lit(entries), 256).alias("codebooks_sha256"))


def similar_text_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 90 % of their three-word shingles, with no link missed."""
    return similar_texts(read_table(spark, folder, "documents"), gram_words=3, percent=90)
