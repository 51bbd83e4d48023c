"""The ready-made jobs over a small folder of invented tables, column by column against brute force."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from placekit.llm import queries

from .conftest import ODD_ROWS, SENTENCE, words

NOTICE = ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
          "General Public License as published by the Free Software Foundation")


def alphanumeric(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """The folder of the tables, and the texts and benchmark items in it by id."""
    rng, folder = random.Random(4), tmp_path_factory.mktemp("corpus")
    base = [rng.choice(SENTENCE) + str(rng.randrange(40)) for _ in range(160)]
    texts = {i: " ".join(rng.choice(SENTENCE) for _ in range(30 + i)) for i in range(40)}
    for i in range(40, 52):  # near copies, each with some words of its own
        texts[i] = " ".join(w if rng.random() > 0.01 else f"own{i}" for w in base)
    texts |= {60: "Under the MIT License or the Apache license.", 61: NOTICE, 62: "a #b $c\na #b $c\n\nd\nd e",
              63: "horrid vile words " * 20, 64: texts[3] + " and " + texts[30]}
    # The table promises one row for each id.
    texts |= {i: text for i, text in ODD_ROWS if i is not None}
    items = {"b2": " ".join(texts[5].split()[4:20]), "a1": " ".join(texts[30].upper().split()[:12]), "c": "nowhere found"}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(items.items()), "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(i, int(i == 63), int(i % 2)) for i in texts], "doc_id long, toxic int, quality int").write.parquet(
        f"{folder}/labels.parquet")
    return str(folder), texts, items


def rows_by_id(frame, *columns):
    rows = frame.collect()
    found = {r.doc_id: tuple(r[c] for c in columns) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("job,percent", [(queries.near_duplicate_groups, 85), (queries.similar_text_groups, 90)])
def test_groups_of_similar_texts(spark, corpus, job, percent):
    folder, texts, _ = corpus
    sets = {}
    for i, text in texts.items():
        w = words(text, lower=True)
        sets[i] = {tuple(w[k:k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    group = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in texts):
            break
    expected = {i: (len(sets[i]), group[i]) for i in texts}
    assert len(set(group.values())) < len(texts)
    assert rows_by_id(job(spark, folder), "n_shingles", "component_id") == expected


def test_quality_counts(spark, corpus):
    folder, texts, _ = corpus
    expected = {}
    for i, text in texts.items():
        w, lines, repeated = words(text), (text or "").split("\n"), set()
        windows = [tuple(w[k:k + 3]) for k in range(len(w) - 2)]
        counts = Counter(windows)
        for k, window in enumerate(windows):
            if counts[window] > 1:
                repeated |= {k, k + 1, k + 2}
        dup = sum(1 for k, line in enumerate(lines) if words(line) and line in lines[:k])
        expected[i] = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), dup, len(repeated),
                       len(w) < 50 or 100 * len(repeated) > 50 * len(w))
    found = queries.document_quality(spark, folder)
    assert rows_by_id(found, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed") == expected
    assert found.where("base_failed and kept").isEmpty()


def test_benchmark_hits(spark, corpus):
    folder, texts, items = corpus
    expected = {}
    for i, text in texts.items():
        w, hit, met = alphanumeric(text), set(), set()
        for name, item in items.items():
            v = alphanumeric(item)
            size = min(10, len(v))
            windows = {tuple(v[k:k + size]) for k in range(len(v) - size + 1)}
            places = [k for k in range(len(w) - size + 1) if tuple(w[k:k + size]) in windows]
            hit |= {k + n for k in places for n in range(size)}
            met |= {name} if places else set()
        expected[i] = (len(w), len(hit), len(met), hashlib.sha256(",".join(sorted(met)).encode()).hexdigest(), bool(hit))
    assert expected[64][2] == 1 and expected[5][4]
    assert rows_by_id(queries.contaminated_documents(spark, folder), "n_words", "n_hit", "n_items", "items_sha256",
                      "contaminated") == expected


def test_repeated_passages(spark, corpus):
    folder, texts, _ = corpus
    split = {i: words(text) for i, text in texts.items()}
    counts = Counter(tuple(w[k:k + 35]) for w in split.values() for k in range(len(w) - 34))
    expected = {}
    for i, w in split.items():
        gone = {k + n for k in range(len(w) - 34) if counts[tuple(w[k:k + 35])] > 1 for n in range(35)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        expected[i] = (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    assert 0 < expected[64][1] < expected[64][0]
    assert rows_by_id(queries.deduplicated_passages(spark, folder), "n_words", "n_removed", "kept_sha256") == expected


def test_licence_phrases_keep_their_labels(spark, corpus):
    folder, texts, _ = corpus
    phrases = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    expected = {}
    for i, text in texts.items():
        w = alphanumeric(text)
        found = [(k, label) for p, label in phrases.items() for k in range(len(w)) if w[k:k + len(p.split())] == p.split()]
        at = [k for k, _ in found]
        expected[i] = (len(w), len(found), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in found})))
    result = queries.document_licenses(spark, folder)
    assert rows_by_id(result, "n_words", "n_base", "first_word", "last_word", "base_labels") == expected
    for base, labels, score in rows_by_id(result, "base_labels", "labels", "score").values():
        listed = labels.split(",") if labels else []
        assert set(filter(None, base.split(","))) <= set(listed) and listed == sorted(set(listed)) and 0 <= score <= 1
    assert rows_by_id(result, "labels")[61] == ("gpl,lgpl",)


def test_toxicity_columns(spark, corpus):
    folder, texts, _ = corpus
    found = rows_by_id(queries.toxic_documents(spark, folder), "held_out", "score", "predicted")
    assert set(found) == set(texts)
    for i, (held_out, score, predicted) in found.items():
        assert held_out == (crc32(str(i).encode()) % 3 == 1) and 0 <= score <= 1 and predicted == int(score >= 0.7)


def test_likelihood_columns(spark, corpus):
    folder, texts, _ = corpus
    tokens = {i: [*words(text, lower=True), None] for i, text in texts.items()}
    held_out = {i: crc32(str(i).encode()) % 7 == 2 for i in texts}
    counts = Counter(t for i, w in tokens.items() if not held_out[i] for t in w)
    n = sum(counts.values())
    found = rows_by_id(queries.text_likelihood(spark, folder), "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
    assert set(found) == set(texts)
    for i, (held, n_tokens, n_known, train_tokens, base, score) in found.items():
        assert (held, n_tokens, n_known, train_tokens) == (held_out[i], len(tokens[i]), sum(t in counts for t in tokens[i]), n)
        assert math.isclose(base, sum(math.log10((counts[t] + 1) / (n + len(counts) + 1)) for t in tokens[i]), rel_tol=1e-9)
        assert math.isfinite(score) and score < 0
