"""Turns a folder of raw documents into a training mix, stage by stage.

run(spark, folder) reads documents.parquet, labels.parquet and benchmark.parquet there. Each
stage works on all documents that the one before kept; the result is written as Parquet under the shared
folder that spark.checkpoint.dir names, so a lost executor costs a task and not the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placekit.llm.decontamination import benchmark_overlap
from placekit.llm.line_dedup import without_repeated_lines
from placekit.llm.near_duplicates import near_duplicates
from placekit.llm.source_mixing import mix_sources
from placekit.llm.toxicity import fit_toxicity, score_toxicity
from placekit.session import parquet_store
from placekit.sources.tables import read_table

TOXIC_FROM = 0.7


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """docs less the rows with an id in dropped; rows without an id stay."""
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that are likely to be toxic."""
    model = fit_toxicity(docs, read_table(spark, folder, "labels"))
    return _without(docs, score_toxicity(docs, model).where(F.col("score") >= TOXIC_FROM))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes repeated three-line passages out, and documents of which nothing is left."""
    cut = without_repeated_lines(docs)
    changed = F.col("lines_removed") > 0
    return (cut.where(~(changed & ~F.col("text").rlike(r"\S")))
            .withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars")))
            .select(*docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group that shares 80 % of its five-word shingles."""
    return _without(docs, near_duplicates(docs, shingle_words=5, percent=80).where("not kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents with a ten-word passage of the benchmark, and those mostly made of its shorter items."""
    benchmark = read_table(spark, folder, "benchmark")
    n_words = F.size(F.regexp_extract_all("text", F.lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"), F.lit(0)))
    found = benchmark_overlap(docs, benchmark.where(n_words >= 10)).where("size(hit_words) > 0")
    short = benchmark.where(n_words.between(1, 9))
    if not short.isEmpty():
        found = found.unionByName(benchmark_overlap(docs, short).where("2 * size(hit_words) > n_words"))
    return _without(docs, found)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draws the sources as evenly as at most two passes over each allow."""
    return mix_sources(docs, repeats=2.0)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix made from the documents of a folder."""
    store = parquet_store(spark, "corpus-pipeline")
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, folder))
    return docs
