"""Duplicate removal against brute force over invented texts."""

import random
from collections import Counter

from placekit.operators.components import connected_components
from placekit.llm.line_dedup import without_repeated_lines
from placekit.llm.near_duplicates import near_duplicates
from placekit.llm.passage_dedup import without_repeated_passages
from placekit.session import parquet_store

from .conftest import ODD_ROWS, SENTENCE, words


def _variants(seed, n=40):
    """Texts with more and more words changed, so that links chain across the threshold."""
    rng, rows = random.Random(seed), []
    base = [rng.choice(SENTENCE) + str(rng.randrange(50)) for _ in range(120)]
    for i in range(n):
        if rng.random() < 0.7:
            base = list(base)
            base[rng.randrange(len(base))] = f"new{i}"
        rows.append((1000 - i, " ".join(base)))
    return rows + ODD_ROWS


def test_near_duplicates_match_comparing_every_pair(table):
    rows = _variants(1) + [(i - 2000, t) for i, t in _variants(2)[:40]]

    def shingles(text):
        w = words(text, lower=True)
        return {tuple(w[i:i + 3]) for i in range(len(w) - 2)} if len(w) > 2 else {tuple(w)} - {()}

    sets = [(i, shingles(t)) for i, t in rows if i is not None]
    group = {i: i for i, _ in sets}
    for _ in sets:
        for a, s in sets:
            for b, t in sets:
                if s and t and 100 * len(s & t) >= 85 * len(s | t):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    found = near_duplicates(table(rows), shingle_words=3, percent=85).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == group
    assert {r.doc_id: r.n_shingles for r in found if r.doc_id is not None} == {i: len(s) for i, s in sets}
    assert all(r.kept == (r.doc_id == r.component_id) for r in found if r.doc_id is not None)
    assert [(r.component_id, r.kept) for r in found if r.doc_id is None] == [(None, True)]


def test_no_documents(table):
    empty = table([])
    assert near_duplicates(empty).count() == 0
    assert without_repeated_lines(empty).count() == 0
    assert without_repeated_passages(empty).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(5, 5), (None, 3), (7, 6)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), parquet_store(spark, "test"))
    assert {r.node: r.component for r in found.collect()} == {
        **{i: 0 for i in range(21)}, **{i: 100 for i in range(100, 130)}}


def test_repeated_passages_match_counting_every_window(table):
    rng = random.Random(3)
    passage = [f"p{i}" for i in range(60)]
    rows = [(i, " ".join([f"a{rng.randrange(10 ** 6)}" for _ in range(30)] + passage[i % 9:] + ["z"] * (i * 7)))
            for i in range(20)]
    rows += [r for r in ODD_ROWS if r[0] != 905] + [(908, " ".join(passage[:35])), (909, " ".join(passage[20:54]))]
    size, counts = 35, Counter()
    for _, text in rows:
        w = words(text)
        counts.update(tuple(w[i:i + size]) for i in range(len(w) - size + 1))
    expected = {}
    for i, text in rows:
        w = words(text)
        gone = {i + k for i in range(len(w) - size + 1) if counts[tuple(w[i:i + size])] > 1 for k in range(size)}
        expected[i] = (" ".join(x for k, x in enumerate(w) if k not in gone), len(w), len(gone))
    found = without_repeated_passages(table(rows)).collect()
    assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in found} == expected


def test_texts_with_one_id_each_lose_their_own_passages(table):
    long, short = [f"a{i}" for i in range(90)], [f"b{i}" for i in range(40)]
    rows = [(1, " ".join(long)), (1, " ".join(short)), (2, " ".join(long[50:])), (3, "c " + " ".join(long[50:])),
            (None, " ".join(short)), (4, " ".join(short[:34])), (5, "same " * 36), (6, "twice " + "here " * 34),
            (6, "twice " + "here " * 34)]
    found = without_repeated_passages(table(rows).repartition(4)).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in found) == [
        (0, 40, 0), (1, 40, 40), (1, 90, 40), (2, 40, 40), (3, 41, 40), (4, 34, 0), (5, 36, 36), (6, 35, 35), (6, 35, 35)]


def test_repeated_lines_keep_their_first_copy(table):
    rows = [(3, "a\nb\nc\nown"), (1, "x\na\nb\nc\nd"), (2, "a\nb\nc\nd"), (4, "r\nr\nr\nr\nr"), (5, "a\nb")] + ODD_ROWS
    docs = table(rows)
    found = without_repeated_lines(docs)
    assert found.columns == [*docs.columns, "lines_removed"]
    texts = {r.doc_id: (r.text, r.lines_removed) for r in found.collect()}
    assert texts[1] == ("x\na\nb\nc\nd", 0)
    assert texts[2] == ("", 4)
    assert texts[3] == ("own", 3)
    assert texts[4] == ("r", 4)
    assert all(texts[i] == (t, 0) for i, t in [(5, "a\nb")] + ODD_ROWS)
