"""Near-duplicate documents by MinHash with tensored banding.

A banded MinHash index with T tables needs T keys per document. Here the keys are
pairs of half keys from two small collections, so about the square root of T half
keys are computed from the text; the tables are formed in Spark by combining them.
Documents that meet in a table are compared on their full shingle sets.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placekit.operators.components import connected_components
from placekit.llm.words import NOT_SPACE, ODD, Words, find_words, mixed, run_hashes, runs_inside, slices
from placekit.session import parquet_store

# MinHash values in one half key; a table's key holds twice as many.
HALF_ROWS = 2
# MinHash values of which four bits each are kept to estimate a pair's overlap.
SKETCHED = 32
# For each of so many hash ranges a bit tells whether a set has an odd number of shingles in it.
PARITY_BITS = 512
# Pairs that share one copy of a much-compared document's row.
SHARED_ROWS = 500


def half_keys(threshold: float, miss: float) -> int:
    """Half keys a side so that a pair at the threshold is missed with at most this chance."""
    return max(2, math.ceil(math.log(miss / 2) / math.log(1 - min(threshold, 0.99) ** HALF_ROWS)))


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """The distinct shingle hashes of each text, sorted.

    A text with fewer words than a shingle has its whole word sequence as its
    only shingle; one without words has none.
    """
    hashes, counts = words.hashes(), words.counts()
    spans = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    ends = np.cumsum(spans)
    values = np.empty(ends[-1] if len(ends) else 0, np.uint64)
    values[np.repeat(counts >= size, spans)] = run_hashes(hashes, size)[runs_inside(words, size)]
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        if len(short):
            values[ends[short] - 1] = run_hashes(hashes, n)[words.first[short]]
    return [np.unique(values[end - n:end]) for end, n in zip(ends, spans)]


def most_differences(threshold: float, values: int, miss: float) -> int:
    """Four-bit MinHash values that may differ between two texts at the threshold.

    More of them differ with at most the chance `miss`.
    """
    differ, chance = (1 - threshold) * 15 / 16, 0.0
    for most in range(values, -1, -1):
        chance += math.comb(values, most) * differ ** most * (1 - differ) ** (values - most)
        if chance > miss:
            return most
    return 0


def _min_hashes(sets: list[np.ndarray], a_side: int) -> tuple[np.ndarray, np.ndarray]:
    """Of texts that have shingles: half keys, both sides beside each other, and sketches."""
    values = np.concatenate(sets)
    at = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    seeds = mixed(np.arange(1, 2 * a_side * HALF_ROWS + 1, dtype=np.uint64) * ODD)
    out = np.zeros((len(sets), 2 * a_side), np.uint64)
    sketch = np.zeros((len(sets), 2), np.uint64)
    for k, seed in enumerate(seeds):
        least = np.minimum.reduceat((values ^ seed) * (seed | np.uint64(1)), at)
        out[:, k // HALF_ROWS] = mixed(out[:, k // HALF_ROWS] * ODD + least)
        if k < SKETCHED:
            sketch[:, k // 16] |= (mixed(least) >> np.uint64(60)) << np.uint64(4 * (k % 16))
    return out.view(np.int64), sketch.view(np.int64)


def parity(shingles: np.ndarray) -> np.ndarray:
    """Parity bits of a shingle set."""
    ranges = (shingles >> np.uint64(64 - PARITY_BITS.bit_length() + 1)).astype(np.int64)
    return np.packbits(np.bincount(ranges, minlength=PARITY_BITS) & 1).view(np.int64)


def signatures(docs: DataFrame, shingle_words: int, a_side: int, lower: bool) -> DataFrame:
    """Per document: set size, digest of the shingle set, half keys, sketch and parity bits."""
    schema = ("doc_id long, n_shingles long, set_key binary, near array<long>, far array<long>, "
              "sketch array<long>, parity array<long>")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(find_words(batch.column("text"), NOT_SPACE, lower), shingle_words)
            full = [i for i, s in enumerate(sets) if len(s)]
            near, far, sketch = ([None] * len(sets) for _ in range(3))
            if full:
                for i, keys, bits in zip(full, *_min_hashes([sets[i] for i in full], a_side)):
                    near[i], far[i], sketch[i] = keys[:a_side], keys[a_side:], bits
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None
                          for s in sets], pa.binary()),
                *(pa.array(x, pa.list_(pa.int64()))
                  for x in (near, far, sketch, [parity(s) if len(s) else None for s in sets])),
            ], names=["doc_id", "n_shingles", "set_key", "near", "far", "sketch", "parity"])

    return docs.select("doc_id", "text").mapInArrow(sign, schema)


def both_ends(pairs: DataFrame, rows: DataFrame, column: str) -> DataFrame:
    """Adds to the pairs (a, b) what rows (doc_id and column) has of them, as one and other in no set order.

    A document in very many pairs has its row copied, so that no task has to send it to all of them.
    """
    ends = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("doc_id"))
    copies = ends.groupBy("doc_id").agg(F.ceil(F.count("*") / SHARED_ROWS).cast("int").alias("copies"))
    sent = rows.join(copies, "doc_id").select(
        "doc_id", column, F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"))
    ends = ends.join(copies, "doc_id").withColumn("copy", F.expr("pmod(xxhash64(a, b), copies)").cast("int"))
    return (ends.join(sent, ["doc_id", "copy"]).groupBy("a", "b")
            .agg(F.min(column).alias("one"), F.max(column).alias("other")))


def confirmed_links(pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int,
                    lower: bool) -> DataFrame:
    """The pairs (a, b) whose full shingle sets overlap by at least `percent` of their union."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "one"):
            left, right = (shingle_sets(find_words(batch.column(c), NOT_SPACE, lower), shingle_words)
                           for c in ("one", "other"))
            shared = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(left, right)])
            union = np.array([len(x) + len(y) for x, y in zip(left, right)]) - shared
            yield batch.select(["a", "b"]).filter(pa.array(100 * shared >= percent * union))

    return both_ends(pairs, texts, "text").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, miss: float = 1e-4,
                    lower: bool = True) -> DataFrame:
    """Groups documents whose sets of word shingles overlap by at least `percent`.

    docs needs doc_id (long) and text; other columns are left aside. Returns one
    row per input row: doc_id, n_shingles, component_id (the smallest doc_id that a
    chain of links reaches) and kept (true for that document).

    Null, empty and blank texts have no shingles and are linked with nothing. Rows
    that repeat a document get the same answer each. Rows without doc_id are kept
    with a null component_id. An empty table gives an empty result.

    Documents with the same shingle set become one row before the index is built,
    so a group of exact copies costs one entry. Each document is first compared with
    one that it meets in the tables (see _first_pairs); only pairs that are still in
    different groups after that are compared with each other.
    """
    store = parquet_store(docs.sparkSession, "near-duplicates")
    a_side = half_keys(percent / 100, miss)
    signed = store(signatures(docs, shingle_words, a_side, lower))
    classes = store(signed.where("set_key is not null and doc_id is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("class_id"), F.first("n_shingles").alias("n"),
        F.first("near").alias("near"), F.first("far").alias("far"), F.first("sketch").alias("sketch"),
        F.first("parity").alias("parity")))
    keys = classes.select("class_id", F.inline(F.expr("flatten(transform(near, (x, i) -> transform(far, (y, j) -> "
                                                      "struct(i, j, xxhash64(i, j, x, y) as key))))")))
    shared = keys.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    met = store(keys.join(shared, "key").select("key", "i", "j", "class_id", "members"))
    texts = store(docs.select("doc_id", "text")
                  .join(met.select(F.col("class_id").alias("doc_id")).distinct(), "doc_id", "left_semi"))

    def confirmed(pairs: DataFrame) -> DataFrame:
        return store(confirmed_links(pairs, texts, shingle_words, percent, lower))

    pairs = store(_first_pairs(met))
    links = confirmed(pairs)
    groups = connected_components(links, store)
    differences = most_differences(percent / 100, min(SKETCHED, 2 * a_side * HALF_ROWS), miss / 10)
    apart = store(_pairs_apart(_split_keys(met, groups).join(classes, "class_id"), percent, differences)
                  .join(pairs, ["a", "b"], "left_anti"))
    if not apart.isEmpty():
        groups = connected_components(links.union(confirmed(apart)), store)

    found = (classes.join(groups, classes.class_id == groups.node, "left")
             .select("set_key", F.coalesce("component", "class_id").alias("component_id")))
    return (signed.join(found, "set_key", "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def _first_pairs(met: DataFrame) -> DataFrame:
    """Pairs each document with the one that leads most of its table keys.

    A key is led by the document that meets the most others in all its keys. In a family of edited copies that is
    the text they were made from, or one close to it, so most of the family is united through it.
    """
    known = met.groupBy("class_id").agg(F.sum("members").alias("known"))
    led = met.join(known, "class_id").groupBy("key").agg(F.max_by("class_id", F.struct("known", "class_id")).alias("leader"))
    return (met.join(led, "key").where("class_id <> leader").groupBy("class_id", "leader").agg(F.count("*").alias("times"))
            .groupBy("class_id").agg(F.max_by("leader", F.struct("times", "leader")).alias("leader"))
            .select(F.least("class_id", "leader").alias("a"), F.greatest("class_id", "leader").alias("b")).distinct())


def _split_keys(met: DataFrame, groups: DataFrame) -> DataFrame:
    """The entries of table keys whose documents are not all in one group yet, with the key's largest group."""
    grouped = (met.join(groups, met.class_id == groups.node, "left")
               .select("key", "i", "j", "class_id", F.coalesce("component", "class_id").alias("group")))
    split = (grouped.groupBy("key", "group").agg(F.count("*").alias("members")).groupBy("key")
             .agg(F.max_by("group", F.struct("members", "group")).alias("largest"), F.count("*").alias("groups"))
             .where("groups > 1").select("key", "largest"))
    return grouped.join(split, "key")


def _pairs_apart(entries: DataFrame, percent: int, differences: int) -> DataFrame:
    """Pairs of different groups that share a table key and may still be similar enough.

    Two sets differ in at least as many shingles as their parity bits do, which
    rules out most pairs for certain; sketches with too many different values rule
    out others. A key's largest group is only joined with the documents outside it.
    """
    bits = [f"p{k}" for k in range(PARITY_BITS // 64)]
    left = entries.selectExpr("key", "i", "j", "class_id", "group", "largest", "n", "near", "far",
                              "sketch[0] as s0", "sketch[1] as s1",
                              *(f"parity[{k}] as {name}" for k, name in enumerate(bits)))
    right = left.where("group <> largest").select(
        "key", *(F.col(c).alias(f"other_{c}") for c in left.columns if c not in ("key", "i", "j", "largest")))

    def differing(column: str) -> str:
        x = f"({column} ^ other_{column})"
        any_bit = " | ".join(f"shiftrightunsigned({x}, {k})" for k in range(4))
        return f"bit_count(({any_bit}) & {0x1111111111111111}L)"

    first_met = " and ".join(f"array_position(zip_with({side}, other_{side}, (x, y) -> x = y), true) = {at} + 1"
                             for side, at in (("near", "i"), ("far", "j")))
    apart = " + ".join(f"bit_count({name} ^ other_{name})" for name in bits)
    return (left.join(right, "key")
            .where(f"group <> other_group and (group = largest or class_id < other_class_id) "
                   f"and {100 + percent} * ({apart}) <= {100 - percent} * (n + other_n) "
                   f"and 100 * least(n, other_n) >= {percent} * greatest(n, other_n) "
                   f"and {differing('s0')} + {differing('s1')} <= {differences} and {first_met}")
            .select(F.least("class_id", "other_class_id").alias("a"), F.greatest("class_id", "other_class_id").alias("b")))
