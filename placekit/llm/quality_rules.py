"""Quality rules for documents, learned as an ordered list of threshold conditions.

Sequential covering finds one rule after another. A rule is a conjunction of
thresholds on text statistics: it is grown on one part of the labelled documents
and pruned on the other, then the documents that it covers are set aside. The list
becomes one Spark conditional expression, which people can read and edit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placekit.llm.words import find_words, run_hashes, runs_inside, slices, text_buffer
from placekit.llm.samples import smallest_hashes
from placekit.session import parquet_store

SYMBOLS = "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper",
          "n_digits", "n_marks", "n_distinct_words"]
# What rules look at: shares and means, so that long and short texts compare.
FEATURES = {
    "words": "n_words",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(n_words, 1)",
    "repeated_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "mark_share": "n_marks / greatest(n_words, 1)",
    "distinct_share": "n_distinct_words / greatest(n_words, 1)",
}
# Thresholds tried for a feature: so many quantiles of the documents not yet covered.
CUTS = 32


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and COUNTS of every text; a null text counts as empty."""
    kinds = np.zeros((4, 256), bool)
    kinds[0, [ord(c) for c in SYMBOLS]] = True
    kinds[1, 65:91] = True
    kinds[2, 48:58] = True
    kinds[3, [ord(c) for c in "!?.,;:-"]] = True

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text")
            words = find_words(texts)
            owners, hashes, n = words.owners(), words.hashes(), batch.num_rows
            data, at = text_buffer(texts)
            begun = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])  # code points before each byte

            def per_text(flags: np.ndarray) -> np.ndarray:
                total = np.concatenate([[0], np.cumsum(flags)])
                return total[at[1:]] - total[at[:-1]]

            def repeats(owner: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
                """The order by text and key, and which of the ordered rows equal the one before."""
                order = np.lexsort((key, owner))
                same = np.zeros(len(order), bool)
                same[1:] = (key[order][1:] == key[order][:-1]) & (owner[order][1:] == owner[order][:-1])
                return order, same

            starts = runs_inside(words, 3)
            order, same = repeats(owners[starts], run_hashes(hashes, 3)[starts])
            often = same.copy()
            often[:-1] |= same[1:]
            covered = np.zeros(len(words) + 2, bool)
            for k in range(3):
                covered[starts[order[often]] + k] = True
            _, again = repeats(owners, hashes)

            lines, repeated_lines = [], []
            for text in texts.to_pylist():
                found = [line for line in (text or "").encode().split(b"\n") if line and not line.isspace()]
                lines.append(len(found))
                repeated_lines.append(len(found) - len(set(found)))
            symbols, upper, digits, marks = (per_text(kind[data]) for kind in kinds)
            chars = np.bincount(owners, begun[words.ends] - begun[words.starts], n)
            columns = [words.counts(), chars, symbols, repeated_lines,
                       np.bincount(owners[covered[:len(words)]], minlength=n), lines, upper, digits, marks,
                       words.counts() - np.bincount(np.sort(owners)[again], minlength=n)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(np.asarray(c).astype(np.int64)) for c in columns)],
                names=["doc_id", *COUNTS])

    return docs.select("doc_id", "text").mapInArrow(measure, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS))


@dataclass(frozen=True)
class Rule:
    """Documents that meet all conditions (feature, "<=" or ">", threshold) are good or not."""

    conditions: tuple[tuple[str, str, float], ...]
    good: bool

    def covers(self, rows: pd.DataFrame) -> np.ndarray:
        out = np.ones(len(rows), bool)
        for feature, sign, value in self.conditions:
            out &= (rows[feature] <= value if sign == "<=" else rows[feature] > value).to_numpy()
        return out

    def expression(self) -> Column:
        return F.expr(" and ".join(f"({FEATURES[f]}) {sign} {value!r}D" for f, sign, value in self.conditions))


def _precision(covered: np.ndarray, wanted: np.ndarray) -> float:
    """Share of wanted among covered, drawn towards one half where few are covered."""
    return (np.sum(covered & wanted) + 1) / (covered.sum() + 2)


def _grow(rows: pd.DataFrame, wanted: np.ndarray, most: int) -> list[tuple[str, str, float]]:
    """Adds the condition with the highest information gain until only wanted rows are covered."""
    conditions, covered = [], np.ones(len(rows), bool)
    while len(conditions) < most and (covered & ~wanted).any():
        best, base = (0.0, None, None), np.log2(_precision(covered, wanted))
        for feature in FEATURES:
            values = rows[feature].to_numpy()
            for cut in np.unique(np.quantile(values[covered], np.linspace(0, 1, CUTS + 1)[:-1])):
                for sign, part in (("<=", covered & (values <= cut)), (">", covered & (values > cut))):
                    gain = np.sum(part & wanted) * (np.log2(_precision(part, wanted)) - base)
                    if gain > best[0]:
                        best = gain, (feature, sign, float(cut)), part
        if best[1] is None:
            break
        feature, sign, cut = best[1]
        above = rows[feature].to_numpy()[covered]
        above = above[above > cut]  # the threshold goes halfway to the next value
        conditions.append((feature, sign, float((cut + above.min()) / 2) if len(above) else cut))
        covered = best[2]
    return conditions


def learn_rules(rows: pd.DataFrame, most_rules: int = 12, most_conditions: int = 4,
                least_precision: float = 0.8) -> list[Rule]:
    """An ordered list of rules from rows with FEATURES and a boolean column good.

    Rules are for the rarer label; what no rule covers gets the other one. A rule has to
    reach least_precision on rows that it wasn't grown on, else the list ends.
    """
    good = rows["good"].to_numpy(bool)
    rare = bool(good.mean() < 0.5) if len(rows) else False
    grown = np.arange(len(rows)) % 3 > 0
    rules, left = [], np.ones(len(rows), bool)
    while len(rules) < most_rules:
        grow, prune = rows[left & grown], rows[left & ~grown]
        wanted, judged = (grow["good"] == rare).to_numpy(), (prune["good"] == rare).to_numpy()
        if not wanted.any() or not judged.any():
            break
        conditions = _grow(grow, wanted, most_conditions)
        if not conditions:
            break

        def worth(n: int) -> float:
            covered = Rule(tuple(conditions[:n]), rare).covers(prune)
            return (np.sum(covered & judged) - np.sum(covered & ~judged)) / max(1, covered.sum())

        rule = Rule(tuple(conditions[:max(range(len(conditions), 0, -1), key=worth)]), rare)
        if _precision(rule.covers(prune), judged) < least_precision:
            break
        rules.append(rule)
        left &= ~rule.covers(rows)
    return rules


def verdict(rules: list[Rule]) -> Column:
    """The rules as one conditional expression over COUNTS; true for good documents."""
    out = F
    for rule in rules:
        out = out.when(rule.expression(), F.lit(rule.good))
    return out.otherwise(F.lit(not rules[0].good)) if rules else F.lit(True)


def judge_quality(docs: DataFrame, labels: DataFrame, most_labelled: int = 50_000, seed: int = 7) -> DataFrame:
    """Text statistics and a quality verdict for every document.

    docs needs doc_id (long) and text, labels doc_id and quality (1 good, 0 bad);
    other columns are left aside. Rules are learned from at most most_labelled labelled
    documents, chosen by a hash of their id. Returns one row per input row: doc_id,
    COUNTS and good.

    Null and empty texts have zero counts and are judged by the same rules. Null labels
    are left out; with no labels, or none that rules can tell apart, every
    document is good.
    """
    store = parquet_store(docs.sparkSession, "quality-rules")
    counts = store(text_statistics(docs))
    labelled = counts.join(labels.where("quality is not null").select("doc_id", F.col("quality").alias("label")),
                           "doc_id")
    sample = (smallest_hashes(labelled, labelled.count(), most_labelled, seed)
              .select((F.col("label") == 1).alias("good"),
                      *(F.expr(f"double({e})").alias(f) for f, e in FEATURES.items())).toPandas())
    return counts.withColumn("good", verdict(learn_rules(sample)))
