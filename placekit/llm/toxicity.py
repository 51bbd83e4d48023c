"""Finds toxic passages in documents and scores documents by them.

Labelled documents give every word a weight: the log-odds of being toxic, with a
Dirichlet prior centred on what is known of the word's beginning, so that unseen forms of a
known word count too. A passage's score is the sum of its weights less a small cost
for every other word. All maximal-scoring passages are found in one pass, and extreme-value
statistics tell how often a clean document of that length has passages as high.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placekit.llm.samples import smallest_hashes
from placekit.llm.words import ALPHANUMERIC, ODD, find_words, found_at, mixed, slices

# Bytes of a word's beginning that are looked at, from the shortest on; None is the whole word.
BEGINNINGS = (4, 5, 6, None)
# Strength of the prior, in occurrences.
PRIOR = 4.0
# No prior is surer than this that a word is toxic.
SUREST = 0.9
# Standard errors taken off a weight.
CAUTION = 1.0
# A word must be at least twice as likely in toxic documents to have a weight. With many labels chance rules out
# even tiny differences of everyday words, whose weights would add up over a long clean text.
LEAST_WEIGHT = math.log(2)
# Expected number of harmless words or beginnings that get a weight by chance.
FALSE_FINDS = 0.01
WORD_COST = 0.02
# A word or beginning seen in fewer toxic documents has no weight of its own.
LEAST_DOCUMENTS = 3
# Stands for the neighbour of a text's first and last word.
EDGE = np.uint64(1)


@dataclass(frozen=True)
class ToxicityModel:
    """keys and weights of words and beginnings, the extreme-value constant and the share of toxic documents."""

    keys: np.ndarray
    weights: np.ndarray
    constant: float
    toxic_share: float


def _keys(words, longest: int | None) -> np.ndarray:
    """Hashes of words or beginnings; those of one length never equal those of another."""
    return mixed(words.hashes(longest) ^ np.array([(longest or 0) + 1], np.uint64) * ODD)


def passages(places: np.ndarray, weights: np.ndarray, cost: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring passages: first word, last word and score.

    places and weights are those of the words with a weight, all above 0; every word
    between them costs `cost`. Each stacked passage remembers the nearest earlier
    one that starts from a lower running total, which makes the search linear.
    """
    stack: list[tuple[float, float, int, int, int]] = []  # total before and after, first, last, earlier
    total, at = 0.0, -1
    for place, weight in zip(places.tolist(), weights.tolist()):
        before = total - cost * (place - at - 1)
        total, at = before + weight, place
        low, first, earlier = before, place, len(stack) - 1
        while earlier >= 0 and stack[earlier][0] >= low:
            earlier = stack[earlier][4]
        while earlier >= 0 and stack[earlier][1] < total:
            low, _, first, _, before_that = stack[earlier]
            del stack[earlier:]
            earlier = before_that
        stack.append((low, total, first, place, earlier))
    return [(first, last, high - low) for low, high, first, last, _ in stack]


def chance(scores: list[float], words: int, constant: float) -> float:
    """How likely a clean document of so many words has passages with scores like these.

    Takes the least likely of the one, two, three, ... best passages together. Once a passage
    scores no more than chance would give, neither it nor any after it can make the text less likely.
    """
    least, total = 1.0, 0.0
    usual = math.log(max(constant * words, 1e-9))
    for r, score in enumerate(sorted(scores, reverse=True), 1):
        if r > 1 and score <= usual:
            break
        total += score - usual
        if r == 1:
            least = -math.expm1(-math.exp(min(50.0, -total)))
        elif total > r * (r - 1):  # where the tail formula for sums holds
            log_p = -total + (r - 1) * math.log(total) - math.lgamma(r + 1) - math.lgamma(r)
            least = min(least, math.exp(min(0.0, log_p)))
    return least


def _passages_of(batch: pa.RecordBatch, keys: np.ndarray, weights: np.ndarray) -> Iterator[tuple[int, list]]:
    """For each text the number of its words and its passages."""
    words = find_words(batch.column("text"), ALPHANUMERIC, lower=True)
    weight = np.zeros(len(words))
    open_words = np.ones(len(words), bool)
    for longest in reversed(BEGINNINGS):  # the longest known beginning decides
        place = found_at(keys, _keys(words, longest))
        new = open_words & (place >= 0)
        weight[new] = weights[place[new]]
        open_words &= ~new
    heavy = np.flatnonzero(weight > 0)
    cuts = np.searchsorted(heavy, words.first)
    for a, b, first, n in zip(cuts, cuts[1:], words.first, words.counts().tolist()):
        yield n, passages(heavy[a:b] - first, weight[heavy[a:b]], WORD_COST) if b > a else []


def _weights(seen: pd.DataFrame, base: float, tried: int) -> dict[int, float]:
    """Log-odds of every word and beginning seen, against the share of toxic documents.

    It is 0 below LEAST_WEIGHT and where the documents could be as toxic by chance, given how many
    words were tried.
    """
    needed = math.log(max(1, tried) / FALSE_FINDS)
    shares: dict[int, float] = {}
    out = {}
    for row in seen.sort_values("level").itertuples():  # beginnings before what they begin
        expected = min(shares.get(row.parent, base), SUREST)
        a, b = row.toxic + PRIOR * expected, row.clean + PRIOR * (1 - expected)
        shares[row.key] = a / (a + b)
        odds = math.log(a / b) - math.log(base / (1 - base))
        evidence = sum(n * math.log(n / (row.toxic + row.clean) / share)
                       for n, share in ((row.toxic, base), (row.clean, 1 - base)) if n)
        weight = odds - CAUTION * math.sqrt(1 / a + 1 / b)
        out[row.key] = weight if evidence > needed and weight >= LEAST_WEIGHT else 0.0
    return out


def _seen(sample: DataFrame, among: np.ndarray | None = None, by_neighbours: bool = False) -> DataFrame:
    """How often words and beginnings are seen in toxic and clean documents of the sample.

    Every document with a key counts; only keys in among are looked at, if it is given.
    by_neighbours counts each pair of neighbours of a key once instead: copies of a text
    have the same ones, so this shows which words only come from one much-copied text.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = find_words(batch.column("text"), ALPHANUMERIC, lower=True)
            hashes, within = words.hashes(), words.owners().astype(np.uint64)
            if by_neighbours:
                around = np.concatenate([[EDGE], hashes, [EDGE]])
                within = mixed(around[:-2] * ODD + around[2:])
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(bool)[words.owners()]
            parent = np.zeros(len(words), np.uint64)
            for level, longest in enumerate(BEGINNINGS):
                key = _keys(words, longest)
                rows = np.arange(len(key)) if among is None else np.flatnonzero(found_at(among, key) >= 0)
                order = rows[np.lexsort((within[rows], key[rows]))]
                new = np.ones(len(order), bool)
                new[1:] = (np.diff(key[order]) != 0) | (np.diff(within[order]) != 0)
                once = order[new]
                if not by_neighbours:
                    found, first, place = np.unique(key[once], return_index=True, return_inverse=True)
                    n = [np.bincount(place[toxic[once] == kind], minlength=len(found)) for kind in (True, False)]
                    once = once[first]
                else:
                    n = [toxic[once].astype(np.int64), (~toxic[once]).astype(np.int64)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(once), level, np.int32)), pa.array(key[once].view(np.int64)),
                    pa.array(parent[once].view(np.int64)), pa.array(within[once].view(np.int64)),
                    *map(pa.array, n)], names=["level", "key", "parent", "within", "toxic", "clean"])
                parent = key

    rows = sample.mapInArrow(find, "level int, key long, parent long, within long, toxic long, clean long")
    if by_neighbours:
        rows = (rows.groupBy("level", "key", "parent", "within")
                .agg(F.max("toxic").alias("toxic"), F.max("clean").alias("clean")))
    return rows.groupBy("level", "key").agg(F.min("parent").alias("parent"), F.sum("toxic").alias("toxic"),
                                            F.sum("clean").alias("clean"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_labelled: int = 15_000, seed: int = 7) -> ToxicityModel:
    """Learns word weights from labelled documents.

    docs needs doc_id and text, labels doc_id and toxic (1 or 0; null rows are left
    out). At most most_labelled documents of each label are used, chosen by a hash of
    their id. Without documents of both labels every weight is 0.
    """
    labels = labels.where("toxic is not null and doc_id is not null").select("doc_id", (F.col("toxic") == 1).alias("toxic"))
    n, n_toxic = labels.agg(F.count("*"), F.coalesce(F.sum(F.col("toxic").cast("int")), F.lit(0))).first()
    if n_toxic in (0, n):
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 1.0, 0.0)
    chosen = (smallest_hashes(labels.where("toxic"), n_toxic, most_labelled, seed)
              .union(smallest_hashes(labels.where("not toxic"), n - n_toxic, most_labelled, seed)))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # 2 * most_labelled rows

    def keys_of(rows: DataFrame) -> np.ndarray:
        return np.sort(rows.select("key").toPandas()["key"].to_numpy(np.int64).view(np.uint64))

    common = keys_of(_seen(sample.where("toxic")).where(f"toxic >= {LEAST_DOCUMENTS}"))
    used, used_clean = min(n_toxic, most_labelled), min(n - n_toxic, most_labelled)
    base = used / (used + used_clean)
    weights = _weights(_seen(sample, common).toPandas(), base, len(common))
    telling = np.sort(np.array([key for key, weight in weights.items() if weight], np.int64).view(np.uint64))
    by_neighbours = _weights(_seen(sample, telling, by_neighbours=True).toPandas(), base, len(common))
    # Words without a weight stay listed, so that a toxic beginning doesn't speak for them.
    weights = {key: min(weight, by_neighbours.get(key, 0.0)) for key, weight in weights.items()}
    keys = np.array(list(weights), np.int64).view(np.uint64)
    order = np.argsort(keys)
    keys, values = keys[order], np.array(list(weights.values()))[order]

    def highest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            # Maximum of the scores S of n words: exp(-constant * n * exp(-S)).
            found = [n * math.exp(-max([0.0, *(p[2] for p in spans)])) for n, spans in _passages_of(batch, keys, values)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.float64())], names=["rate"])

    rate = sample.where("not toxic").select("text").mapInArrow(highest, "rate double").agg(F.avg("rate")).first()[0]
    return ToxicityModel(keys, values, 1 / max(rate or 1.0, 1e-9), n_toxic / n)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Scores every document and lists its toxic passages.

    docs needs doc_id (long) and text; other columns are left aside. Returns one
    row per input row: doc_id, score (0 to 1: how likely the document is toxic)
    and passages (first and last word, from 0, and score of each significant passage). Null and
    empty texts score 0. An empty table gives an empty result.
    """
    schema = ("doc_id long, score double, "
              "passages array<struct<first_word: long, last_word: long, score: double>>")
    share = model.toxic_share

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores, listed = [], []
            for n, spans in _passages_of(batch, model.keys, model.weights):
                p = chance([s[2] for s in spans], n, model.constant) if spans else 1.0
                scores.append(share / (share + (1 - share) * p) if spans else 0.0)
                listed.append([dict(zip(("first_word", "last_word", "score"), s)) for s in spans
                               if chance([s[2]], n, model.constant) < 0.05])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(scores, pa.float64()),
                pa.array(listed, pa.list_(pa.struct([("first_word", pa.int64()), ("last_word", pa.int64()),
                                                     ("score", pa.float64())])))],
                names=["doc_id", "score", "passages"])

    return docs.select("doc_id", "text").mapInArrow(score, schema)
