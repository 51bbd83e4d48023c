"""The trie of conversations: which beginnings they share, and what sharing them would save.

A node is a sequence of first turns that some conversation has. It is known by its depth and a 128-bit
hash of the sequence, so equal beginnings meet without a walk from the root.

Totals over subtrees are rolled up in bands of depth. A node adds its values to its ancestors within its
band only, which bounds the rows it becomes. The sums at the top nodes of the bands are then those of a tree that is
lower by the height of a band; it is rolled up in the same way, and its finished totals are handed
to the ancestors in the band above. So the rounds grow with the logarithm of the depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placekit.session import parquet_store

# Turn numbers are cut into blocks of 2 ** BLOCK_BITS, so that no task needs all turns of a long conversation.
BLOCK_BITS = 10
# Conversation ids are joined to texts in runs of 2 ** RUN_BITS ids at most.
RUN_BITS = 12
BAND_HEIGHT = 8
WORD = r"[^\x20\x09-\x0D]+"
ROOT = "named_struct('depth', 0L, 'a', 0L, 'b', 0L)"


def numbered_turns(turns: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Every turn with its position in its conversation, from 1; null role or text becomes empty.

    turns has conv_id, turn, role and text. Turns without a number come first; turns with the same
    number are ordered by role and text. Rows without conv_id are left out.
    """
    turns = turns.where("conv_id is not null").select(
        "conv_id", F.coalesce(F.shiftright("turn", BLOCK_BITS), F.lit(-(2 ** 62))).alias("block"), "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    skipped = store(turns.groupBy("conv_id", "block").agg(F.count("*").alias("n"))
                    .select("conv_id", "block", F.sum("n").over(earlier).alias("skipped")).where("skipped > 0"))
    place = F.row_number().over(Window.partitionBy("conv_id", "block").orderBy(
        F.asc_nulls_first("turn"), "role", "text"))
    return (turns.join(skipped, ["conv_id", "block"], "left")
            .select("conv_id", "block", (place + F.coalesce("skipped", F.lit(0))).alias("position"), "role", "text"))


def _steps(turns: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """A row per conversation and turn: the node it leads to, the node it comes from and the words of its text."""
    hashed = store(numbered_turns(turns, store).select(
        "conv_id", "block", "position", F.xxhash64("position", "role", "text").alias("a"),
        F.xxhash64("text", "role", "position").alias("b"), F.regexp_count("text", F.lit(WORD)).alias("words")))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = store(hashed.groupBy("conv_id", "block").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
                    .select("conv_id", "block", F.bit_xor("a").over(earlier).alias("a_before"),
                            F.bit_xor("b").over(earlier).alias("b_before")).where("a_before is not null"))
    upto = Window.partitionBy("conv_id", "block").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)

    def running(name: str) -> Column:
        return F.bit_xor(name).over(upto).bitwiseXOR(F.coalesce(f"{name}_before", F.lit(0)))

    return (hashed.join(carried, ["conv_id", "block"], "left")
            .withColumns({"to_a": running("a"), "to_b": running("b")})
            .select("conv_id", F.expr("named_struct('depth', position, 'a', to_a, 'b', to_b)").alias("node"),
                    F.expr(f"if(position = 1, {ROOT}, named_struct('depth', position - 1, 'a', to_a ^ a, 'b', to_b ^ b))")
                    .alias("parent"), "words"))


def _ancestors(paths: DataFrame, step: int) -> DataFrame:
    """Per node its ancestors in its band, from the top down; the top node of a band gets the whole band above.

    paths has the nodes of every conversation at depths that step divides.
    """
    band = F.expr(f"node.depth div {step * BAND_HEIGHT}")
    is_top = F.expr(f"node.depth > 0 and node.depth % {step * BAND_HEIGHT} = 0")
    return (paths.select("conv_id", "node", F.explode(
                F.when(is_top, F.array(band - 1, band)).otherwise(F.array(band))).alias("band"))
            .groupBy("conv_id", "band").agg(F.sort_array(F.collect_list("node")).alias("path"))
            .select(F.posexplode("path").alias("n", "node"), "path").where("n > 0")
            .groupBy("node").agg(F.first(F.expr("slice(path, 1, n)")).alias("above")))


def _subtree_sums(paths: DataFrame, own: DataFrame, deepest: int, store: Callable[[DataFrame], DataFrame],
                  step: int = 1) -> DataFrame:
    """leaves and tokens of own (one row per node), added up over every node's subtree."""
    def added(rows: DataFrame) -> DataFrame:
        return store(rows.groupBy("node").agg(F.sum("leaves").alias("leaves"), F.sum("tokens").alias("tokens")))

    band = step * BAND_HEIGHT
    is_top = F.expr(f"node.depth % {band} = 0")
    above = store(_ancestors(paths, step))
    inside = F.when(is_top, F.array("node")).otherwise(F.array_append("above", F.col("node")))
    sums = added(own.join(above, "node", "left").select(F.explode(inside).alias("node"), "leaves", "tokens"))
    if deepest < band:
        return sums
    tops = _subtree_sums(paths.where(is_top), sums.where(is_top), deepest, store, band)
    handed = tops.join(above, "node").select(F.explode("above").alias("node"), "leaves", "tokens")
    return added(sums.unionByName(handed))


def _id_digests(ends: DataFrame) -> DataFrame:
    """Per node the SHA-256 of the ids of the conversations that end there, ascending and comma-joined.

    Ids are joined in short runs first; a task then feeds the runs of a node to the hash one by one.
    """
    runs = (ends.groupBy("node", F.shiftright("conv_id", RUN_BITS).alias("run"))
            .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
            .select("node.*", "run", "ids"))
    key = ["depth", "a", "b"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha = None, None
        for batch in batches:
            done = []
            for *own, ids in zip(*(batch.column(c).to_pylist() for c in [*key, "ids"])):
                if own == node:
                    sha.update(b",")
                else:
                    if node:
                        done.append((*node, sha.hexdigest()))
                    node, sha = own, hashlib.sha256()
                sha.update(ids.encode())
            yield _digest_rows(done)
        if node:
            yield _digest_rows([(*node, sha.hexdigest())])

    return (runs.repartition(*key).sortWithinPartitions(*key, "run")
            .mapInArrow(digest, "depth long, a long, b long, ends_sha256 string")
            .select(F.struct(*key).alias("node"), "ends_sha256"))


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * 4
    return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.string())],
                                      names=["depth", "a", "b", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations, the empty one included.

    turns has conv_id (long), turn, role and text; other columns are left aside. conversations may name further
    ones (conv_id) that have no turns. numbered_turns tells how nulls and ties are ordered; a row that occurs twice is two turns.
    Without any conversation the result is empty.

    Columns, all long but the last one: conv_id, the smallest one that begins so; depth, the number of turns;
    parent_conv_id, the same of the beginning without its last turn (null at the root); n_convs that begin so;
    n_children, beginnings with one turn more; n_leaves, beginnings in the subtree that nothing goes on from;
    saved_tokens, the words that need not be stored or read again if every text in the subtree is kept once;
    and ends_sha256, the SHA-256 of the ids of conversations that end here, ascending and comma-joined.
    """
    store = parquet_store(turns.sparkSession, "prefix-trie")
    ids = turns.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.select("conv_id"))
    roots = ids.where("conv_id is not null").distinct().select(
        F.col("conv_id").cast("long"), F.expr(ROOT).alias("node"), F.expr(f"if(true, null, {ROOT})").alias("parent"),
        F.lit(0).alias("words"))
    steps = store(_steps(turns, store).unionByName(roots))
    nodes = store(steps.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("parent").alias("parent"),
        F.first("words").alias("words")))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = store(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))))
    own = nodes.select("node", (F.col("n_children") == 0).cast("long").alias("leaves"),
                       ((F.col("n_convs") - 1) * F.col("words")).alias("tokens"))
    deepest = nodes.agg(F.max("node.depth")).first()[0] or 0
    sums = _subtree_sums(steps.select("conv_id", "node"), own, deepest, store)
    digests = _id_digests(steps.groupBy("conv_id").agg(F.max("node").alias("node")))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(parents, "parent", "left").join(sums, "node").join(digests, "node", "left")
            .select("conv_id", "node.depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"),
                    F.col("tokens").alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
