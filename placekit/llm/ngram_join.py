"""Exact similarity join of texts on their word n-grams, as a search for sets with enough common entries.

Two sets are similar if they have at least T n-grams in common, where T follows from their sizes. Every n-gram
has an inverted list of the sets that hold it. Of a set's lists, the T - 1 longest can be set aside: a similar set
must turn up in one of the others. So only the short lists are merged, and whether a candidate is in
enough of the long ones is found by binary search in its sorted n-grams.

Long lists belong to n-grams that many texts share. What a text shares with a whole family of edited copies is
therefore never merged, except where it has hardly any n-grams of its own.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placekit.operators.components import connected_components
from placekit.llm.near_duplicates import both_ends, shingle_sets
from placekit.llm.words import NOT_SPACE, ODD, find_words, mixed, slices
from placekit.session import parquet_store


def size_classes(largest: int, percent: int) -> list[int]:
    """Smallest sizes of classes such that similar sets are in one class or in neighbouring ones."""
    starts = [1]
    while starts[-1] <= largest:
        starts.append(starts[-1] * 100 // percent + 1)
    return [*starts, starts[-1] * 100 // percent + 1]


def range_marks(grams: np.ndarray, starts: list[int], percent: int) -> np.ndarray:
    """Hashes of the parts of a sorted set, of which similar sets have at least one in common.

    The space of hashes is cut into one range more than the number of entries in which two similar sets can
    differ. So in some range they do not differ.
    """
    own = bisect_right(starts, len(grams)) - 1
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed(grams))])
    out = []
    for size_class in (own, own + 1):
        ranges = 2 * (starts[size_class + 1] - 1) * (100 - percent) // (100 + percent) + 1
        edges = np.arange(1, ranges, dtype=np.uint64) * np.uint64((2 ** 64 - 1) // ranges)
        at = np.concatenate([[0], np.searchsorted(grams, edges), [len(grams)]])
        names = mixed(np.arange(ranges, dtype=np.uint64) + np.uint64(size_class << 40))
        out.append(mixed((sums[at[1:]] - sums[at[:-1]]) * ODD ^ names))
    return np.concatenate(out)


def _digest(grams: np.ndarray) -> bytes | None:
    return hashlib.blake2b(grams.tobytes(), digest_size=16).digest() if len(grams) else None


def _signed(docs: DataFrame, gram_words: int, percent: int, lower: bool) -> DataFrame:
    """Per document the size and a digest of its set, and the set's range marks."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(find_words(batch.column("text"), NOT_SPACE, lower), gram_words)
            starts = size_classes(max(map(len, sets)), percent)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([_digest(s) for s in sets], pa.binary()),
                pa.array([range_marks(s, starts, percent).view(np.int64) if len(s) else None for s in sets],
                         pa.list_(pa.int64())),
            ], names=["doc_id", "n_shingles", "set_key", "marks"])

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, n_shingles long, set_key binary, marks array<long>")


def _gram_sets(docs: DataFrame, gram_words: int, lower: bool) -> DataFrame:
    """The sorted n-gram hashes of each text, with their digest."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(find_words(batch.column("text"), NOT_SPACE, lower), gram_words)
            yield pa.RecordBatch.from_arrays([
                pa.array([_digest(s) for s in sets], pa.binary()),
                pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], names=["set_key", "grams"])

    return docs.select("text").mapInArrow(collect, "set_key binary, grams array<long>")


def _short_lists(sets: DataFrame, percent: int, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The entries of all inverted lists that have to be merged, less those of n-grams that only one set has.

    place counts the set's n-grams whose lists are shorter, from 0.
    """
    entries = sets.select("set_id", "n", F.explode("grams").alias("gram"))
    lists = store(entries.groupBy("gram").agg(F.count("*").alias("length")).where("length > 1"))
    in_order = entries.join(lists, "gram").groupBy("set_id", "n").agg(
        F.sort_array(F.collect_list(F.struct("length", "gram"))).alias("lists"))
    return (in_order.select("set_id", "n", F.posexplode("lists.gram").alias("k", "gram"),
                            (F.col("n") - F.size("lists")).alias("alone"))
            .withColumn("place", F.expr("alone + k")).where(f"100 * place <= {100 - percent} * n")
            .select("gram", "set_id", "n", "place"))


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) with enough n-grams in common, found by binary search in the larger set."""
    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            enough = []
            for one, other in zip(batch.column("one"), batch.column("other")):
                few, many = sorted((x.values.to_numpy().view(np.uint64) for x in (one, other)), key=len)
                at = np.minimum(np.searchsorted(many, few), len(many) - 1)
                common = int((many[at] == few).sum())
                enough.append(100 * common >= percent * (len(few) + len(many) - common))
            yield batch.select(["a", "b"]).filter(pa.array(enough, pa.bool_()))

    return both_ends(pairs, sets.select(F.col("set_id").alias("doc_id"), "grams"), "grams").mapInArrow(
        probe, "a long, b long")


def _first_links(entries: DataFrame) -> DataFrame:
    """Pairs each set with the one that leads most of its lists.

    A list is led by the set with the fewest n-grams in shorter ones. In a family of edited copies that is the text
    they were made from, so most of the family is united through it.
    """
    led = entries.groupBy("gram").agg(F.min_by("set_id", F.struct("place", "set_id")).alias("leader"))
    return (entries.join(led, "gram").where("set_id <> leader").groupBy("set_id", "leader").agg(F.count("*").alias("times"))
            .groupBy("set_id").agg(F.max_by("leader", F.struct("times", "leader")).alias("leader"))
            .select(F.least("set_id", "leader").alias("a"), F.greatest("set_id", "leader").alias("b")).distinct())


def _open_pairs(entries: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs from different groups that meet in a short list and can still have enough n-grams in common.

    The largest group in a list is only joined with the sets outside it, never with itself.
    """
    entries = entries.join(groups, entries.set_id == groups.node, "left").select(
        "gram", "set_id", "n", "place", F.coalesce("component", "set_id").alias("group"))
    mixed_lists = (entries.groupBy("gram", "group").agg(F.count("*").alias("members")).groupBy("gram")
                   .agg(F.max_by("group", F.struct("members", "group")).alias("largest"), F.count("*").alias("groups"))
                   .where("groups > 1").select("gram", "largest"))
    entries = entries.join(mixed_lists, "gram")
    others = entries.where("group <> largest").select(
        "gram", *(F.col(c).alias(f"other_{c}") for c in ("set_id", "n", "place", "group")))
    needed = f"{percent} * (n + other_n)"
    return (entries.join(others, "gram")
            .where(f"group <> other_group and {100 + percent} * (n - place) >= {needed} "
                   f"and {100 + percent} * (other_n - other_place) >= {needed}")
            .select(F.least("set_id", "other_set_id").alias("a"), F.greatest("set_id", "other_set_id").alias("b"))
            .distinct())


def similar_texts(docs: DataFrame, gram_words: int = 5, percent: int = 80, lower: bool = True) -> DataFrame:
    """Groups texts whose sets of word n-grams overlap by at least percent of their union; no link is missed.

    docs needs doc_id (long) and text; other columns are left aside. Returns one row per input row: doc_id,
    n_shingles (the size of its set) and component_id, the smallest doc_id that a chain of links reaches.

    A text with fewer words than an n-gram has its whole word sequence as its only entry. Null, empty and blank texts
    have none and are linked with nothing. Rows that repeat a document get the same answer each; different texts
    with one doc_id are linked each by what it holds. Rows without doc_id have no component_id and link nothing.
    An empty table gives an empty result.

    Equal sets become one before the search, so a group of exact copies costs one entry. Sets without a
    range mark in common with another (see range_marks) have no similar one and are not searched.
    """
    store = parquet_store(docs.sparkSession, "similar-texts")
    signed = store(_signed(docs, gram_words, percent, lower))
    sets = store(signed.where("set_key is not null and doc_id is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("marks").alias("marks"))
        .withColumn("set_id", F.monotonically_increasing_id()))
    marks = sets.select("set_id", F.explode("marks").alias("mark"))
    repeated = store(marks.groupBy("mark").agg(F.count("*").alias("sets")).where("sets > 1").select("mark"))
    near = store(marks.join(repeated, "mark").select("set_id").distinct()
                 .join(sets.select("set_id", "set_key", "doc_id", "n"), "set_id"))
    searched = store(_gram_sets(docs.join(near.select("doc_id").distinct(), "doc_id", "left_semi"), gram_words, lower)
                     .join(near.select("set_key", "set_id", "n"), "set_key"))
    # Only rows with one doc_id can give a set twice. Without such rows its n-grams need not be moved.
    if searched.count() > near.count():
        searched = store(searched.dropDuplicates(["set_id"]))

    entries = store(_short_lists(searched, percent, store))
    links = store(_similar(_first_links(entries), searched, percent))
    groups = connected_components(links, store)
    more = store(_similar(_open_pairs(entries, groups, percent), searched, percent))
    if not more.isEmpty():
        groups = connected_components(links.unionByName(more), store)

    named = sets.select("set_id", "set_key").join(groups, F.col("set_id") == groups.node, "left").select(
        "set_key", F.coalesce("component", "set_id").alias("group"))
    grouped = signed.join(named, "set_key", "left")
    lowest = grouped.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return (grouped.join(lowest, "group", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
                    .alias("component_id")))
