"""Removes lines that repeat an earlier passage of three lines anywhere in a corpus.

Only DataFrame functions are used. Every run of three consecutive lines is hashed;
of runs with one hash the first in the order of doc_id and line stays, and the lines
of all later ones go.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placekit.session import parquet_store

# Two hashes of the lines i, i + 1 and i + 2, for every i.
WINDOW_HASHES = """
    transform(sequence(0, size(lines) - 3), i -> struct(
        xxhash64(lines[i], lines[i + 1], lines[i + 2]) as key,
        hash(lines[i + 2], lines[i], lines[i + 1]) as check))
"""
# The lines that no window of a removed start covers, joined again.
KEPT_TEXT = """
    array_join(transform(
        array_except(sequence(0, size(lines) - 1), flatten(transform(starts, s -> array(s, s + 1, s + 2)))),
        i -> lines[i]), '\n')
"""


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """Documents without the lines of later copies of a three-line passage.

    docs needs doc_id and text. All its columns are returned, text with the lines
    taken out, and lines_removed (long) after them; a column of that name is replaced.

    Windows overlap: a copied passage of n lines goes as a whole, and of a line that repeats over
    and over the first one stays. Some copy of every line always stays. Texts of fewer than three
    lines, null texts and rows without doc_id stay as they are; passages of empty lines
    alone don't count. Rows with one doc_id count as one document, so a repeated row
    doesn't lose what it shares with itself. An empty table gives an empty result.
    """
    store = parquet_store(docs.sparkSession, "repeated-lines")
    windows = store(
        docs.where("doc_id is not null").select("doc_id", F.split("text", "\n").alias("lines"))
        .where("size(lines) > 2").select("doc_id", F.posexplode(F.expr(WINDOW_HASHES)).alias("start", "window"))
        .select("doc_id", "start", "window.*").where("key <> xxhash64('', '', '')"))
    shared = (windows.groupBy("key", "check")
              .agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n")).where("n > 1"))
    later = (windows.join(shared, ["key", "check"])
             .where("struct(doc_id, start) <> first")
             .groupBy(F.col("doc_id").alias("later_id")).agg(F.collect_set("start").alias("starts")))
    columns = [docs[c] for c in docs.columns if c not in ("text", "lines_removed")]
    joined = docs.join(later, docs["doc_id"] == later["later_id"], "left").select(
        F.struct(*columns).alias("rest"), docs["text"].alias("text"), F.split(docs["text"], "\n").alias("lines"),
        later["starts"].alias("starts"))
    cut = joined.select("rest", "lines", F.when(F.col("starts").isNull(), F.col("text"))
                        .otherwise(F.expr(KEPT_TEXT)).alias("text"),
                        F.expr("size(array_distinct(flatten(transform(starts, s -> array(s, s + 1, s + 2)))))")
                        .alias("gone"))
    return cut.select(*(F.col("text") if c == "text" else F.col("rest")[c].alias(c)
                        for c in docs.columns if c != "lines_removed"),
                      F.greatest(F.coalesce("gone", F.lit(0)), F.lit(0)).cast("long").alias("lines_removed"))
