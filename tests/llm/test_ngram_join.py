"""The n-gram join against a comparison of all pairs of texts."""

import random

import numpy as np
import pytest

from placekit.llm import ngram_join
from placekit.llm.ngram_join import range_marks, similar_texts, size_classes
from tests.llm.conftest import ODD_ROWS, words


def grams(text, size):
    found = words(text, lower=True)
    return {tuple(found[i:i + size]) for i in range(max(1, len(found) - size + 1))} if found else set()


def plain_groups(rows, size, percent):
    """(doc_id, set size, smallest linked doc_id) of every row, by comparing all pairs."""
    sets = [(i, grams(text, size)) for i, text in rows]
    group = {n: n for n in range(len(sets))}

    def top(n):
        while group[n] != n:
            n = group[n]
        return n

    for x, (i, one) in enumerate(sets):
        for y in range(x):
            other = sets[y][1]
            if (i is not None and sets[y][0] is not None and one and other
                    and 100 * len(one & other) >= percent * len(one | other)):
                group[top(x)] = top(y)
    least = {}
    for n, (i, _) in enumerate(sets):
        if i is not None:
            least[top(n)] = min(i, least.get(top(n), i))
    return sorted(((i, len(s), None if i is None else least[top(n)]) for n, (i, s) in enumerate(sets)), key=str)


def edited(base, chance, edits):
    out = list(base)
    for _ in range(edits):
        out[chance.randrange(len(out))] = f"new{chance.randrange(10 ** 6)}"
    return " ".join(out)


@pytest.mark.parametrize("size,percent", [(3, 90), (2, 60), (5, 80)])
def test_equals_comparing_all_pairs(spark, table, size, percent):
    chance = random.Random(size)
    vocabulary = [f"w{n}" for n in range(40)]
    rows = []
    for family in range(6):
        base = [chance.choice(vocabulary) for _ in range(chance.choice([4, 12, 60, 150]))]
        rows += [(100 * family + n, edited(base, chance, chance.randrange(len(base) // 8 + 2))) for n in range(25)]
        rows += [(100 * family + 50 + n, " ".join(base[:len(base) - n])) for n in range(4)]
    rows += ODD_ROWS
    chance.shuffle(rows)
    got = sorted((tuple(r) for r in similar_texts(table(rows), size, percent).collect()), key=str)
    assert got == plain_groups(rows, size, percent)


def test_ngrams_are_only_moved_to_drop_repeated_rows(spark, table, monkeypatch):
    plans, parquet_store = [], ngram_join.parquet_store

    def recorded(*args):
        def store(df, keep=parquet_store(*args)):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return keep(df)
        return store
    monkeypatch.setattr(ngram_join, "parquet_store", recorded)
    chance = random.Random(1)
    base = [f"w{n}" for n in range(60)]
    rows = [(n, edited(base, chance, n % 5)) for n in range(30)]
    assert sorted((tuple(r) for r in similar_texts(table(rows), 3, 80).collect()), key=str) == plain_groups(rows, 3, 80)
    assert not [plan for plan in plans if "first(grams" in plan]
    # A row that is there twice is still searched once.
    assert similar_texts(table(rows + rows[:3]), 3, 80).count() == 33
    assert [plan for plan in plans if "first(grams" in plan]


def test_no_texts(table):
    assert similar_texts(table([])).count() == 0


@pytest.mark.parametrize("percent", [60, 80, 90, 97])
def test_similar_sets_share_a_range_mark(percent):
    random_bits = np.random.default_rng(percent)
    for n in (1, 2, 5, 9, 10, 11, 19, 40, 333):
        base = np.unique(random_bits.integers(0, 2 ** 64, n, dtype=np.uint64))
        starts = size_classes(2 * n, percent)
        for _ in range(50):
            # As many entries are dropped and added as the threshold allows.
            drop = int(random_bits.integers(0, n * (100 - percent) // 100 + 1))
            add = (n - drop) * 100 // percent - n
            other = np.unique(np.concatenate([random_bits.permutation(base)[drop:], random_bits.integers(
                0, 2 ** 64, max(0, add), dtype=np.uint64)]))
            common = len(np.intersect1d(base, other))
            if 100 * common >= percent * (len(base) + len(other) - common):
                assert len(np.intersect1d(range_marks(base, starts, percent), range_marks(other, starts, percent)))
