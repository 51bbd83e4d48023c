"""Vector codes against a search that measures every entry."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from placekit.llm.queries import compressed_vectors
from placekit.llm.vector_codes import NearestEntry, encode_vectors


@pytest.mark.parametrize("count,width,spread", [(1, 3, 5), (16, 8, 40), (70, 4, 6), (130, 2, 1000)])
def test_nearest_entry_equals_measuring_all(count, width, spread):
    random = np.random.default_rng(count)
    entries = random.integers(-spread, spread, (count, width))
    points = random.integers(-2 * spread, 2 * spread, (500, width))
    distances = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
    for radius in (0, 1, spread, 100 * spread):
        nearest, error = NearestEntry(entries).search(points, radius)
        assert (nearest == distances.argmin(axis=1)).all()
        assert (error == distances.min(axis=1)).all()


def plain_codes(vectors: dict[int, list[float]], parts: int, entries: int, rounds: int):
    """Codes and codebooks by Python integers, measuring every entry."""
    whole = {k: [int(np.floor(4096 * x)) for x in v] for k, v in vectors.items()}
    width = len(next(iter(whole.values()))) // parts
    cut = {k: [v[p * width:(p + 1) * width] for p in range(parts)] for k, v in whole.items()}
    books = [[cut[k][p] for k in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(part, p):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), i) for i, e in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(parts):
            members = {}
            for v in cut.values():
                members.setdefault(nearest(v[p], p)[1], []).append(v[p])
            for i, own in members.items():
                books[p][i] = [sum(x) // len(own) for x in zip(*own)]
    found = {k: [nearest(part, p) for p, part in enumerate(v)] for k, v in cut.items()}
    return {k: ([i for _, i in v], sum(d for d, _ in v)) for k, v in found.items()}, books


def test_codes_and_codebooks_equal_a_plain_search(spark):
    random = np.random.default_rng(5)
    vectors = {int(k): [float(np.float32(x)) for x in random.normal(0, 0.3, 8)] for k in random.permutation(60)}
    vectors[61] = vectors[3]
    rows = [(k, v, k % 2, "x") for k, v in vectors.items()]
    rows += [(100, None, 1, "x"), (101, [0.1] * 7 + [float("nan")], 1, "x"), (102, [0.1] * 7 + [None], 1, "x"),
             (103, [float("inf")] * 8, 1, "x"), (104, [], 1, "x"), (105, [0.5], 1, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, error string").repartition(3)
    codes, books = encode_vectors(table, parts=4, entries=5, rounds=3)
    expected, plain_books = plain_codes(vectors, 4, 5, 3)
    assert codes.columns == ["vec_id", "label", "code", "error"]
    assert {r.vec_id: (r.code, r.error) for r in codes.collect()} == expected
    assert books.tolist() == plain_books


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(2, [1.0, 2.0, 3.0]), (1, [1.0, 2.0, 3.0])], "vec_id long, embedding array<double>")
    codes, books = encode_vectors(table, parts=2, entries=16)
    assert sorted((r.vec_id, r.code, r.error) for r in codes.collect()) == [(1, [0, 0], 0), (2, [0, 0], 0)]
    assert books.shape == (2, 2, 2)
    codes, books = encode_vectors(table.limit(0))
    assert codes.count() == 0 and books.size == 0


def test_query_columns(spark, tmp_path):
    random = np.random.default_rng(9)
    vectors = {k: [float(np.float32(x)) for x in random.normal(0, 0.2, 16)] for k in range(40)}
    rows = [(k, v, None if k % 5 == 0 else k % 3) for k, v in vectors.items()]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(
        f"{tmp_path}/embeddings.parquet")
    expected, books = plain_codes(vectors, 8, 16, 6)
    labels = {r[0]: r[2] for r in rows}
    got = compressed_vectors(spark, str(tmp_path)).collect()
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    digest = spark.range(1).select(F.sha2(F.lit(text), 256)).first()[0]
    assert len(got) == 40
    for r in got:
        code, error = expected[r.vec_id]
        same = [expected[k][1] for k in labels if labels[k] == labels[r.vec_id]]
        assert (r.code, r.error, r.label_error, r.codebooks_sha256) == (
            "".join(f"{i:02x}" for i in code), error, sum(same), digest)
