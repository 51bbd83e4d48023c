"""Scores texts with a hierarchical Pitman-Yor language model learned from a corpus.

Every word has a Chinese restaurant for the words that follow it, and all restaurants share one parent.
Only the numbers of tables matter. Gibbs sampling draws them for every pair of words at once, given
the parent and the size of the restaurant; then the parent's counts are merged. Pairs and words stay in Spark.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placekit.llm.words import ODD, Words, find_words, found_at, mixed, slices
from placekit.session import parquet_store

# Words are known by hashes with the first bit set, common ones by their place in a sorted array.
FIRST_BIT = np.uint64(1 << 63)
# The end of a text, also what stands before its first word.
END = FIRST_BIT
# What belongs to so many common words or pairs is sent to every task; that of all others is joined.
COMMON = 1_000_000
DISCOUNT, STRENGTH = 0.5, 1.0


@dataclass(frozen=True)
class WordCounts:
    """Training counts of all words in table, and the sorted hashes of those seen at least `least` times in common.

    tokens and types count the table's occurrences and rows.
    """

    table: DataFrame
    tokens: int
    types: int
    least: int
    common: np.ndarray
    common_n: np.ndarray


@dataclass(frozen=True)
class Seating:
    """The tables of all restaurants, by word.

    table has for each word the tables in its restaurant (inside), those that serve it elsewhere (serving), its tables
    in the parent (top) and a random size of its restaurant (size). common has the same for common words.
    """

    table: DataFrame
    common: dict[str, np.ndarray]
    serving: float
    top: float


def _least_common(table: DataFrame) -> int:
    """The lowest n that no more than COMMON rows reach."""
    per_count = table.groupBy(F.least("n", F.lit(10_000)).alias("n")).agg(F.count("*").alias("rows")).collect()
    reached, least = 0, 10_001
    for n, rows in sorted(((row.n, row.rows) for row in per_count), reverse=True):
        if reached + rows > COMMON:
            break
        reached, least = reached + rows, n
    return least


def count_words(docs: DataFrame, store) -> WordCounts:
    """How often every word, and the end of a text, occurs in docs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, n = np.unique(find_words(batch.column("text"), lower=True).hashes() | FIRST_BIT, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.append(words, END).view(np.int64)),
                                              pa.array(np.append(n, batch.num_rows))], names=["word", "n"])

    table = store(docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    tokens, types = table.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    least = _least_common(table)
    common = table.where(F.col("n") >= least).toArrow()
    words, n = common["word"].to_numpy().view(np.uint64), common["n"].to_numpy()
    order = np.argsort(words)
    return WordCounts(table, tokens, types, least, words[order], n[order])


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """For every word and end of a text: the text and the hash."""
    texts = len(words.first) - 1
    tokens = np.full(len(words) + texts, END)
    tokens[np.arange(len(words)) + words.owners()] = words.hashes() | FIRST_BIT
    return np.repeat(np.arange(texts), words.counts() + 1), tokens


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """A hash of every token and the one before it."""
    return mixed(np.append(END, tokens[:-1])[:len(tokens)] * ODD + tokens)


def count_pairs(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """How often each word follows each: before, word, n. Common words are given by their place."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            _, tokens = _tokens(find_words(batch.column("text"), lower=True))
            _, at, n = np.unique(_pairs(tokens), return_index=True, return_counts=True)
            place = found_at(common, tokens)
            names = np.where(place >= 0, place, tokens.view(np.int64))
            before = np.append(names[-1], names[:-1])  # the last token is an end
            yield pa.RecordBatch.from_arrays([pa.array(before[at]), pa.array(names[at]), pa.array(n)],
                                             names=["before", "word", "n"])

    return (docs.select("text").mapInArrow(count, "before long, word long, n long")
            .groupBy("before", "word").agg(F.sum("n").alias("n")))


def tables(n: np.ndarray, pull: np.ndarray, draws: np.ndarray | None = None) -> np.ndarray:
    """At how many tables n customers with one dish sit: the mean, or drawn with numbers from 0 to 1.

    k tables have a weight of pull ** k times the number of seatings, weighed as a discount of 1/2 does. Weights are
    summed from the likeliest k outwards until they vanish, so the work hardly grows with n.
    """
    n, pull = n.astype(float), np.maximum(4 * pull, 1e-200)
    b = 2 * n - 1 + pull
    likeliest = np.clip(np.floor(2 * pull * n / (b + np.sqrt(np.maximum(b * b - 4 * pull * n, 0)))) + 1, 1, n)

    def others() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for step in (1, -1):
            rows = np.flatnonzero(likeliest < n if step > 0 else likeliest > 1)
            k, weight = likeliest[rows], np.ones(len(rows))
            while len(rows):
                low = np.minimum(k, k + step)
                weight = weight * (pull[rows] * (n[rows] - low) / (low * (2 * n[rows] - low - 1))) ** step
                k = k + step
                yield rows, k, weight
                more = (weight > 1e-15) & (k < n[rows] if step > 0 else k > 1)
                rows, k, weight = rows[more], k[more], weight[more]

    total, moment = np.ones(len(n)), likeliest.copy()
    for rows, k, weight in others():
        total[rows] += weight
        moment[rows] += k * weight
    if draws is None:
        return moment / total
    out, left = likeliest.copy(), draws * total - 1
    for rows, k, weight in others():
        here = left[rows] >= 0
        out[rows[here]] = k[here]
        left[rows] -= weight
    return out


def _with_rare(pairs: DataFrame, words: DataFrame, columns: list[str]) -> DataFrame:
    """pairs with the columns of both words, null for common ones."""
    known = words.where("word < 0")
    for side in ("before", "word"):
        # Common words match nothing; a number of its own for each pair spreads them over all tasks.
        key = F.when(F.col(side) < 0, F.col(side)).otherwise(F.abs(F.hash("before", "word")).cast("long"))
        right = known.select(F.col("word").alias("key"), *(F.col(c).alias(f"{side}_{c}") for c in columns))
        pairs = pairs.withColumn("key", key).join(right, "key", "left").drop("key")
    return pairs


def _filled(batch: pa.RecordBatch, side: str, column: str, common: np.ndarray) -> np.ndarray:
    """A column of one of the words of each pair, from the array for common words."""
    names = batch.column(side).to_numpy()
    if f"{side}_{column}" not in batch.schema.names:
        return common[names]
    joined = batch.column(f"{side}_{column}").to_numpy(zero_copy_only=False)
    return np.where(names >= 0, common[np.maximum(names, 0)], joined) if len(common) else joined


def _both_ways(pairs: DataFrame, words: DataFrame, columns: list[str], task: Callable, schema: str) -> DataFrame:
    """Runs a task over pairs of common words as they are, and over all others with their words' columns."""
    common = (F.col("before") >= 0) & (F.col("word") >= 0)
    return (pairs.where(common).mapInArrow(task, schema)
            .unionByName(_with_rare(pairs.where(~common), words, columns).mapInArrow(task, schema)))


def _per_word(seat: Callable[[pa.RecordBatch], np.ndarray], n_common: int) -> Callable:
    """A task that adds up the tables of each pair by both of its words."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, n_common))
        for batch in batches:
            seated = seat(batch)
            for side, name in enumerate(("before", "word")):
                names = batch.column(name).to_numpy()
                here = names >= 0
                np.add.at(sums[side], names[here], seated[here])
                if not here.all():
                    values = [seated[~here], np.zeros(int((~here).sum()))]
                    yield pa.RecordBatch.from_arrays([pa.array(names[~here]), pa.array(values[side]),
                                                      pa.array(values[1 - side])], names=["word", "inside", "serving"])
        some = np.flatnonzero(sums.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(sums[0][some]), pa.array(sums[1][some])],
                                         names=["word", "inside", "serving"])
    return add


PER_WORD = "word long, inside double, serving double"


def sample_seating(pairs: DataFrame, counts: WordCounts, store, sweeps: int, burn_in: int = 3,
                   seed: int = 7) -> tuple[Seating, np.ndarray, DataFrame]:
    """Gibbs sampling of all tables.

    Returns the last seating and, averaged over the sweeps from burn_in on, the parent's probability of each common
    word and of all words (word, chance). Every dish starts at one table in each restaurant.
    """
    n_common, types = len(counts.common), counts.types + 1  # one for all unseen words
    alone = store(pairs.where("n = 1").mapInArrow(_per_word(lambda batch: np.ones(len(batch)), n_common), PER_WORD)
                  .groupBy("word").agg(F.sum("inside").alias("inside"), F.sum("serving").alias("serving")))
    repeated = store(pairs.where("n > 1"))

    def merged(added: DataFrame, top: float, sweep: int) -> Seating:
        def parent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                word, inside, serving = (c.to_numpy() for c in batch.columns)
                rng = np.random.default_rng([seed, sweep, len(word), int(word[:1].view(np.uint64).sum())])
                pull = DISCOUNT * rng.gamma(STRENGTH / DISCOUNT + top) / types
                own, several = np.ones(len(word)), serving > 1
                own[several] = tables(serving[several], np.full(several.sum(), pull), rng.random(several.sum()))
                size = rng.gamma(STRENGTH / DISCOUNT + inside)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own), pa.array(size)],
                                                 names=["word", "inside", "serving", "top", "size"])

        table = store(alone.unionByName(added).groupBy("word")
                      .agg(F.sum("inside").alias("inside"), F.sum("serving").alias("serving"))
                      .mapInArrow(parent, PER_WORD + ", top double, size double"))
        rows = table.where("word >= 0").toArrow()
        common = {name: np.zeros(n_common) for name in ("inside", "serving", "top", "size")}
        for name, values in common.items():
            values[rows["word"].to_numpy()] = rows[name].to_numpy()
        return Seating(table, common, *table.agg(F.coalesce(F.sum("serving"), F.lit(0.0)),
                                                 F.coalesce(F.sum("top"), F.lit(0.0))).first())

    now = merged(repeated.mapInArrow(_per_word(lambda batch: np.ones(len(batch)), n_common), PER_WORD), counts.types, 0)
    chances, samples = np.zeros(n_common), []
    for sweep in range(1, sweeps + 1):
        def seat(batch: pa.RecordBatch, sweep=sweep, size=now.common["size"], serving=now.common["serving"],
                 top=now.common["top"], totals=(now.serving, now.top)) -> np.ndarray:
            chance = parent_chance(_filled(batch, "word", "serving", serving), _filled(batch, "word", "top", top),
                                   *totals, types)
            names = batch.column("before").to_numpy().view(np.uint64) * ODD + batch.column("word").to_numpy().view(np.uint64)
            rng = np.random.default_rng([seed, sweep, len(names), int(mixed(names[:1]).sum())])
            return tables(batch.column("n").to_numpy(), DISCOUNT * _filled(batch, "before", "size", size) * chance,
                          rng.random(len(names)))

        now = merged(_both_ways(repeated, now.table, ["serving", "top", "size"], _per_word(seat, n_common), PER_WORD),
                     now.top, sweep)
        if sweep > burn_in or sweep == sweeps:
            chances += parent_chance(now.common["serving"], now.common["top"], now.serving, now.top, types)
            samples.append(now.table.where("word < 0").select("word", parent_chance(
                F.col("serving"), F.col("top"), now.serving, now.top, types).alias("chance")))
    rare = samples[0]
    for sample in samples[1:]:
        rare = rare.unionByName(sample)
    return now, chances / len(samples), rare.groupBy("word").agg((F.sum("chance") / len(samples)).alias("chance"))


def parent_chance(serving: np.ndarray | Column, top: np.ndarray | Column, all_serving: float, all_top: float, types: int):
    """The parent's probability of words with so many tables below and in it."""
    return (serving - DISCOUNT * top + (STRENGTH + DISCOUNT * all_top) / types) / (STRENGTH + all_serving)


def score_texts(docs: DataFrame, training: DataFrame, sweeps: int = 8) -> DataFrame:
    """log10 probability of every text under a model learned from the training texts.

    Both tables need text, docs also doc_id (long); other columns are left aside. Words are separated by
    ASCII white space, A-Z count as a-z, and the end of a text counts as a token. Returns one row per
    input row: doc_id, n_tokens, n_known (tokens seen in training), train_tokens, unigram_score (log10
    probability from add-one word counts alone) and score. A text's perplexity is 10 ** (-score / n_tokens).

    Null and empty texts consist of their end. With no training texts every token is unknown. An empty table gives an
    empty result.
    """
    store = parquet_store(docs.sparkSession, "language-model")
    counts = count_words(training, store)
    common, common_n = counts.common, counts.common_n
    pairs = store(count_pairs(training, common))
    seating, chance, rare_chance = sample_seating(pairs, counts, store, sweeps)
    size = seating.common["size"]
    rare_words = store(counts.table.where(F.col("n") < counts.least).join(rare_chance, "word")
                       .join(seating.table.select("word", "size"), "word"))

    # The mean number of tables of every pair, then of every restaurant: with these all probabilities add up to 1.
    def mean_tables(batch: pa.RecordBatch) -> np.ndarray:
        n, out = batch.column("n").to_numpy(), np.ones(len(batch))
        pull = DISCOUNT * _filled(batch, "before", "size", size) * _filled(batch, "word", "chance", chance)
        out[n > 1] = tables(n[n > 1], pull[n > 1])
        return out

    inside = store(_both_ways(pairs, rare_words, ["size", "chance"], _per_word(mean_tables, len(common)), PER_WORD)
                   .groupBy("word").agg(F.sum("inside").alias("inside")))
    rows = inside.where("word >= 0").toArrow()
    common_inside = np.zeros(len(common))
    common_inside[rows["word"].to_numpy()] = rows["inside"].to_numpy()
    new = (STRENGTH + DISCOUNT * common_inside) / (STRENGTH + common_n)  # probability of a new table
    rare_words = store(rare_words.join(inside, "word").withColumn(
        "new", (F.lit(STRENGTH) + DISCOUNT * F.col("inside")) / (F.lit(STRENGTH) + F.col("n"))).drop("inside")
        .withColumnRenamed("n", "seen"))

    def gain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = []
            for side in ("before", "word"):
                name = batch.column(side).to_numpy()
                names.append(np.where(name >= 0, common[np.maximum(name, 0)], name.view(np.uint64))
                             if len(common) else name.view(np.uint64))
            n = batch.column("n").to_numpy()
            from_parent = _filled(batch, "before", "new", new) * _filled(batch, "word", "chance", chance)
            own = (n - DISCOUNT * mean_tables(batch)) / (STRENGTH + _filled(batch, "before", "seen", common_n))
            yield pa.RecordBatch.from_arrays([pa.array(mixed(names[0] * ODD + names[1]).view(np.int64)), pa.array(n),
                                              pa.array(np.log10(1 + own / from_parent))], names=["pair", "n", "gain"])

    # How much likelier a pair is than from the parent alone.
    gains = store(_both_ways(pairs, rare_words, ["seen", "size", "chance", "new"], gain, "pair long, n long, gain double"))
    least_pair = _least_common(gains)
    rows = gains.where(F.col("n") >= least_pair).select("pair", "gain").toArrow()
    order = np.argsort(rows["pair"].to_numpy().view(np.uint64))
    common_pairs, common_gain = rows["pair"].to_numpy().view(np.uint64)[order], rows["gain"].to_numpy()[order]

    # Every token is drawn once and followed once, so both parts of its probability are looked up together.
    level, norm = np.log10(chance) + np.log10(new), counts.tokens + counts.types + 1
    unseen = float(np.log10(parent_chance(0, 0, seating.serving, seating.top, counts.types + 1)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = find_words(batch.column("text"), lower=True)
            owner, tokens = _tokens(words)
            follows = _pairs(tokens)
            place, pair_place = found_at(common, tokens), found_at(common_pairs, follows)
            here, paired = place >= 0, pair_place >= 0
            n = common_n[place[here]]
            size = batch.num_rows

            def summed(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
                return np.bincount(rows, values, size).astype(float)  # without rows it counts in integers

            def listed(rows: np.ndarray, values: np.ndarray) -> pa.Array:
                cuts = np.searchsorted(owner[rows], np.arange(size + 1)).astype(np.int32)
                return pa.ListArray.from_arrays(pa.array(cuts), pa.array(values[rows].view(np.int64)))

            yield pa.RecordBatch.from_arrays([
                batch.column("row"), batch.column("doc_id"), pa.array(words.counts() + 1, pa.int64()),
                pa.array(summed(owner[here], np.ones(len(n))).astype(np.int64)),
                pa.array(summed(owner[here], np.log10((n + 1) / norm))),
                pa.array(summed(owner[here], level[place[here]]) + summed(owner[paired], common_gain[pair_place[paired]])),
                listed(np.flatnonzero(~here), tokens), listed(np.flatnonzero(~paired), follows),
            ], names=["row", "doc_id", "n_tokens", "n_known", "unigram_score", "score", "rare", "pairs"])

    scored = store(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        score, "row long, doc_id long, n_tokens long, n_known long, unigram_score double, score double, "
               "rare array<long>, pairs array<long>"))
    rare = (scored.select("row", F.explode("rare").alias("word")).join(rare_words, "word", "left")
            .withColumn("n", F.coalesce("seen", F.lit(0)))
            .groupBy("row").agg(
                F.sum((F.col("n") > 0).cast("long")).alias("more_known"),
                F.sum(F.log10((F.col("n") + 1) / F.lit(norm))).alias("more_unigram"),
                F.sum(F.coalesce(F.log10("chance") + F.log10("new"), F.lit(unseen))).alias("more_score")))
    rare_pairs = (scored.select("row", F.explode("pairs").alias("pair"))
                  .join(gains.where(F.col("n") < least_pair).select("pair", "gain"), "pair")
                  .groupBy("row").agg(F.sum("gain").alias("more_gain")))
    return scored.drop("rare", "pairs").join(rare, "row", "left").join(rare_pairs, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(counts.tokens).cast("long").alias("train_tokens"),
        (F.col("unigram_score") + F.coalesce("more_unigram", F.lit(0.0))).alias("unigram_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0)) + F.coalesce("more_gain", F.lit(0.0))).alias("score"))
