"""Scans, scores and mixes over invented texts, against brute force where there is one answer."""

import math
import os
import pkgutil
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import tiktoken
from pyspark.sql import functions as F

from corpus_pipeline import drop_contaminated
from placekit.llm import decontamination, language_model
from placekit.llm.decontamination import benchmark_overlap
from placekit.llm.language_model import score_texts
from placekit.llm.license_scan import CREATIVE_COMMONS, TEXTS, scan_licenses
from placekit.llm.quality_rules import COUNTS, judge_quality, text_statistics
from placekit.llm.samples import smallest_hashes
from placekit.llm.source_mixing import TOKENS, mix_sources
from placekit.llm.token_counts import PATTERN, count_section_tokens, read_ranks
from placekit.llm.toxicity import _weights, chance, fit_toxicity, passages, score_toxicity

from .conftest import ODD_ROWS, SENTENCE, words

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _prose(rng, n):
    return [rng.choice(SENTENCE) for _ in range(n)]


@pytest.mark.parametrize("block_chars", [decontamination.BLOCK_CHARS, 200])
def test_benchmark_overlap_matches_looking_for_every_window(spark, table, monkeypatch, block_chars):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", block_chars)
    rng = random.Random(5)
    items = [(f"i{k}", " ".join(_prose(rng, 14))) for k in range(6)]
    items += [("short", "Seven birds!"), ("null", None), (None, "the the"), ("empty", "--"), ("copy", items[0][1])]
    rows = [(k, " ".join(_prose(rng, 9) + items[k % 6][1].upper().split()[k % 5:] + ["seven, BIRDS"] * (k % 2)))
            for k in range(12)] + ODD_ROWS
    rows += [(1, " ".join(rows[2][1].split()[::-1])), (None, rows[3][1]), (None, rows[3][1])]

    def parts(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows: dict = {}
    for name, text in items:
        w = parts(text)
        for k in range(len(w) - min(10, len(w)) + 1 if w and name else 0):
            windows.setdefault(tuple(w[k:k + 10]), set()).add(name)
    expected = []
    for i, text in rows:
        w, hit, met = parts(text), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if tuple(w[k:k + size]) in windows:
                    hit |= set(range(k, k + size))
                    met |= windows[tuple(w[k:k + size])]
        expected.append((str(i), len(w), sorted(hit), sorted(met)))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = benchmark_overlap(table(rows), benchmark).collect()
    assert sorted((str(r.doc_id), r.n_words, r.hit_words, r["items"]) for r in found) == sorted(expected)
    assert not any(r.hit_words for r in benchmark_overlap(table(rows), benchmark.limit(0)).collect())


def test_short_benchmark_items_drop_only_documents_made_of_them(spark, table, tmp_path):
    spark.createDataFrame([("short", "New York"), ("long", " ".join(SENTENCE[:12])), ("null", None), ("none", "--")],
                          "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = table([(1, "A clean text about a week in New York and its parks"), (2, "new york!"),
                  (3, "before " + " ".join(SENTENCE[1:11]) + " after"), (4, " ".join(SENTENCE[:9])), (5, None)])
    assert sorted(r.doc_id for r in drop_contaminated(spark, docs, str(tmp_path)).collect()) == [1, 4, 5]


def test_section_tokens_add_up_to_the_document(table):
    with open(RANKS) as f:
        encoding = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=read_ranks(f.read().split("\n")),
                                     special_tokens={})
    rows = [(1, "one line\n\n\n  two lines\nçödé <|endoftext|>"), (2, "\n"), (3, "a\n")] + ODD_ROWS[:7]
    for rule in ("start", "end", "most"):
        found = count_section_tokens(table(rows), RANKS, rule=rule).collect()
        total = Counter()
        for r in found:
            total[r.doc_id] += r.n_tokens
        assert total == sum((Counter({i: len(encoding.encode_ordinary(t))}) for i, t in rows if t), Counter())
        assert {r.section for r in found if r.doc_id == 1} == {0, 1, 2, 3, 4}
    two = count_section_tokens(table([(1, "ab\ncd")]), RANKS, fields=("key", "text")).collect()
    assert [(r.field, r.section, r.n_bytes) for r in two] == [("key", 0, 2), ("text", 0, 3), ("text", 1, 2)]


def test_quality_rules_find_what_tells_labels_apart(spark, table):
    rng = random.Random(7)
    rows = [(i, " ".join(w + "***" * (i % 4 == 0) for w in _prose(rng, 80))) for i in range(200)] + ODD_ROWS
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(100)] + [(150, None), (None, 1)],
                                   "doc_id long, quality int")
    found = {r.doc_id: r.good for r in judge_quality(table(rows), labels).collect()}
    assert all(found[i] == (i % 4 > 0) for i in range(200))
    assert all(r.good for r in judge_quality(table(rows), labels.limit(0)).collect())
    counts = {r.doc_id: r for r in text_statistics(table([(1, "Ab c*\nx\nAb c*\n\nx y 7!"), (2, None)])).collect()}
    assert [counts[1][c] for c in COUNTS] == [8, 13, 2, 1, 6, 4, 2, 1, 1, 5]
    assert not any(counts[2][c] for c in COUNTS)


def test_toxic_documents_are_found_in_held_out_texts(spark, table):
    # "grumbl..." and "snarf" stand in for insults.
    rng = random.Random(9)

    def text(i):
        w = _prose(rng, 60)
        if i % 5 == 0:
            for k in range(0, 60, 20):
                w[k + rng.randrange(20)] = rng.choice(["snarf", "grumbl" + rng.choice("abcdefgh")])
        return " ".join(w)

    rows = [(i, text(i)) for i in range(600)] + [r for r in ODD_ROWS if (r[0] or 0) > 899]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)] + [(401, None)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in score_toxicity(table(rows), fit_toxicity(table(rows), labels)).collect()}
    assert all((found[i].score >= 0.7) == (i % 5 == 0) for i in range(400, 600))
    assert found[900].score == found[901].score == 0 and found[400].passages
    assert all(r.score == 0 for r in score_toxicity(table(rows), fit_toxicity(table(rows), labels.limit(0))).collect())


def test_sample_holds_the_smallest_hashes(spark):
    rows = spark.range(5000).withColumnRenamed("id", "doc_id").repartition(9)
    plain = rows.orderBy(F.xxhash64("doc_id", F.lit(3)), "doc_id").limit(200)
    assert smallest_hashes(rows, 5000, 200, 3).collect() == plain.collect()
    assert smallest_hashes(rows, 5000, 6000, 3).count() == 5000
    assert smallest_hashes(rows.limit(0), 0, 10, 3).count() == 0


def test_passages_that_chance_explains_change_nothing():
    assert chance([9.0, 8.0], 1000, 0.01) < chance([9.0], 1000, 0.01)
    assert chance([9.0, 8.0] + [1.0] * 500, 1000, 0.01) == chance([9.0, 8.0], 1000, 0.01)


def test_everyday_words_have_no_toxic_weight_however_many_labels():
    # A tenth of the documents is toxic. Word 1 is in slightly more of them, word 2 in hardly any others.
    for size in (1, 10, 1000):
        seen = pd.DataFrame({"level": 3, "key": [1, 2], "parent": 0, "toxic": [2400 * size, 450 * size],
                             "clean": [17_000 * size, 9 * size]})
        weights = _weights(seen, base=0.1, tried=100_000)
        assert weights[1] == 0 and weights[2] > 3


def test_passages_are_those_of_the_definition():
    import numpy as np
    rng = random.Random(11)
    for _ in range(200):
        places = sorted(rng.sample(range(60), 8))
        weights = [rng.randrange(1, 9) for _ in places]
        scores = [-1.0] * 60
        for p, w in zip(places, weights):
            scores[p] = w

        def best(a, b):
            """The highest-scoring stretch of scores[a:b], then those left and right of it."""
            found = max(((sum(scores[i:j]), i - j, -i, i, j) for i in range(a, b) for j in range(i + 1, b + 1)),
                        default=(0,))
            if found[0] <= 0:
                return []
            return best(a, found[3]) + [found[0]] + best(found[4], b)

        assert sorted(s for *_, s in passages(np.array(places), np.array(weights), 1.0)) == sorted(best(0, 60))


def test_license_notices_and_phrases(table):
    rows = [(1, "x Released under the MIT License. y MIT-License"), (2, "redistribution and use in source and binary "
            "forms with or even without modification are permitted provided that the following conditions are met"),
            (3, "an apache  LICENSE"), (4, "permission is not a license")] + ODD_ROWS
    found = {r.doc_id: r for r in scan_licenses(table(rows)).collect()}
    assert [(p.first_word, p.label) for p in found[1].phrases] == [(4, "mit"), (7, "mit")]
    assert [(n.first_word, n.last_word, n.label) for n in found[1].notices] == [(1, 5, "mit")]
    assert [n.label for n in found[2].notices] == ["bsd"] and not found[2].phrases
    assert [p.label for p in found[3].phrases] == ["apache"]
    assert not any(found[i].phrases or found[i].notices for i in [4, *(i for i, _ in ODD_ROWS)])


def test_related_licenses_are_told_apart(table):
    whole = {name: pkgutil.get_data("placekit.llm", f"license_texts/{name}.txt").decode() for name in TEXTS}
    rows = [(k, f"some words before {text} and some after") for k, text in enumerate(whole.values())]
    expected = [[label] for label in TEXTS.values()]
    for label, name in CREATIVE_COMMONS.items():
        rows.append((len(rows), f"This work is licensed under a Creative Commons {name} 4.0 International License."))
        expected.append([label])
    # Made up for the test: a whole licence with a word changed here and there.
    rows.append((len(rows), " ".join("changed" if k % 90 == 50 else w for k, w in enumerate(whole["gpl-2"].split()))))
    expected.append(["gpl"])
    found = {r.doc_id: [n.label for n in r.notices] for r in scan_licenses(table(rows)).collect()}
    assert [found[k] for k in range(len(rows))] == expected


def test_language_model_counts_and_normalises(table):
    rng = random.Random(13)
    rows = [(i, " ".join(_prose(rng, 40))) for i in range(100)] + ODD_ROWS
    training = [r for r in rows if r[0] is not None and r[0] % 7]
    counts = Counter(w for _, t in training for w in [*words(t, lower=True), None])
    total, kinds = sum(counts.values()), len(counts)
    for r in score_texts(table(rows), table(training)).collect():
        tokens = [*words(dict(rows)[r.doc_id], lower=True), None]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[t] > 0 for t in tokens), total)
        assert math.isclose(r.unigram_score, sum(math.log10((counts[t] + 1) / (total + kinds + 1)) for t in tokens))
        assert r.score < 0
    # One-word texts and the unknown word share out all probability.
    seen = {w for w in counts if w}
    single = score_texts(table([(i, w) for i, w in enumerate(seen)]), table(training)).agg(F.sum(F.pow(F.lit(10.0), "score")))
    assert 0 < single.first()[0] < 1


def test_every_word_has_its_own_followers(spark, table, monkeypatch):
    # 400 pairs of words that share their endings and frequency: only the word before tells them apart.
    rows = [(i, f"left{i % 400:03}ing right{i % 400:03}ing") for i in range(1600)]
    pairs = [(0, "left007ing right007ing"), (1, "left007ing right008ing"), (2, "left007ing unseen")]
    scores = []
    for common in (language_model.COMMON, 3):  # with nearly all words and pairs joined
        monkeypatch.setattr(language_model, "COMMON", common)
        scores.append({r.doc_id: r.score for r in score_texts(table(pairs), table(rows)).collect()})
        assert scores[-1][0] > scores[-1][1] + 1 > scores[-1][2] + 1
    assert all(math.isclose(scores[0][i], scores[1][i], abs_tol=0.05) for i in range(3))


def test_number_of_tables_follows_the_seating_process():
    # By hand: two customers share a table with weight 1/2 * pull or have two with pull ** 2.
    assert np.allclose(language_model.tables(np.array([2, 2]), np.array([0.5, 2.0])), [1.5, 1.8])
    # With very many customers, the tables after the first have a Poisson distribution.
    many = language_model.tables(np.full(20_000, 10 ** 6), np.full(20_000, 3.0), np.random.default_rng(1).random(20_000))
    assert abs(many.mean() - 7) < 0.1 and abs(many.var() - 6) < 0.3
    assert np.allclose(language_model.tables(np.array([10 ** 6]), np.array([3.0])), 7, atol=0.01)


def test_mixed_sources_meet_their_budget(spark):
    rows = [(i, "w " * 10, "big" if i % 10 else None) for i in range(4000)] + [(9999, None, "big"), (9998, " ", "tiny")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(docs, repeats=2.0)
    tokens = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(F.expr(TOKENS)).alias("n")).collect()}
    assert set(tokens) == {"big", None}
    assert abs(sum(tokens.values()) - 40_000) < 1500 and abs(tokens[None] - 8000) < 500
    assert mixed.agg(F.max("mix_pass")).first()[0] <= 1
    assert mix_sources(docs.limit(0)).count() == 0


def test_language_model_without_training_texts_knows_no_token(spark):
    docs = spark.createDataFrame([(1, "a b a"), (2, None), (3, "")], "doc_id long, text string")
    rows = {r.doc_id: r for r in score_texts(docs, docs.where("false")).collect()}
    assert {i: (r.n_tokens, r.n_known, r.train_tokens) for i, r in rows.items()} == {1: (4, 0, 0), 2: (1, 0, 0), 3: (1, 0, 0)}
    assert all(math.isfinite(r.score) and r.unigram_score == 0 for r in rows.values())
