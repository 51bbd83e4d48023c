import numpy as np
from pyspark.sql import functions as F

from placekit.operators import profile


def test_exact_quartiles_match_linear_interpolation(spark):
    rng = np.random.default_rng(7)
    vals = np.concatenate([rng.normal(45, 0.1, 5000), np.full(300, 44.98), [0.0, 0.0]])
    df = spark.createDataFrame([(float(v), float(v) * 2) for v in vals] + [(None, 1.0)],
                               "a double, b double")
    out = {r.column_name: r for r in profile.describe_numeric({"t": df}).collect()}
    for col, data in (("t.a", vals), ("t.b", np.append(vals * 2, 1.0))):
        r = out[col]
        assert r["count"] == len(data)
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            assert abs(r[name] - np.quantile(data, q)) < 1e-9
        assert abs(r.std - np.std(data, ddof=1)) < 1e-9
        assert r["min"] == data.min() and r["max"] == data.max()


def test_profile_counts_nulls_and_distinct(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", None), ("", 2.0), (None, 2.0)],
                               "s string, x double")
    out = {r.column_name: r for r in profile.profile_columns(df).collect()}
    assert (out["s"].null_count, out["s"].distinct_count, out["s"].null_pct) == (1, 2, 25.0)
    assert (out["x"].data_type, out["x"].distinct_count) == ("double", 2)
    approx = {r.column_name: r for r in profile.profile_columns_approx(df).collect()}
    assert approx["s"].distinct_count == 2 and approx["x"].null_count == 1


def test_top_values_ranked_by_count_then_value(spark):
    df = spark.createDataFrame([(v,) for v in "bbaaccd"] + [(None,)], "s string")
    got = [(r.rank, r.value, r.cnt) for r in
           sorted(profile.top_values(df, n=3).collect(), key=lambda r: r.rank)]
    assert got == [(1, "a", 2), (2, "b", 2), (3, "c", 2)]


def test_search_names_unicode_case(spark):
    df = spark.createDataFrame([("CAFÉ Nord",), ("cafe",), (None,), ("Lu's Sandwiches",)],
                               "name string")
    assert profile.search_names(df, "café").count() == 1
    assert profile.search_names(df, "cafe|café").count() == 2
    assert profile.search_names(df, "LU'S|lu sandwich").count() == 1


def test_quartiles_of_frequent_values_infinities_and_tiny_columns(spark):
    half = [5.0] * 400 + [float(i) for i in range(399)]
    columns = {"half": half, "one": [3.0], "two": [1.0, 2.0], "ends": [-np.inf, -np.inf, 1.0, np.inf, np.inf]}
    tables = {name: spark.createDataFrame([(v,) for v in values], "x double").repartition(5)
              for name, values in columns.items()}
    tables["none"] = spark.createDataFrame([(None,)], "x double")
    out = {r.column_name: r for r in profile.describe_numeric(tables).collect()}
    assert set(out) == {f"{name}.x" for name in columns}
    for name in ("half", "one", "two"):
        got = out[f"{name}.x"]
        assert (got.p25, got.p50, got.p75) == tuple(np.quantile(columns[name], [0.25, 0.5, 0.75]))
    assert (out["ends.x"].p25, out["ends.x"].p50, out["ends.x"].p75) == (-np.inf, 1.0, np.inf)


def test_sketched_summary_is_close_to_the_exact_one(spark):
    df = spark.range(2001).selectExpr("cast(id as double) x")
    got = profile.describe_numeric({"t": df}, approx=True).first()
    assert (got["count"], got["min"], got["max"], got["mean"]) == (2001, 0.0, 2000.0, 1000.0)
    assert abs(got.p25 - 500) <= 1 and abs(got.p50 - 1000) <= 1 and abs(got.p75 - 1500) <= 1


def test_shapes_count_every_stage_once(spark):
    df = spark.range(100).withColumn("b", F.lit(1)).repartition(7)
    steps = [("even", lambda d: d.where("id % 2 = 0")), ("wide", lambda d: d.withColumn("c", F.lit(2))),
             ("none", lambda d: d.where("id < 0"))]
    assert [tuple(r) for r in profile.stage_shapes(("all", df), steps).collect()] == [
        ("all", 100, 2), ("even", 50, 2), ("wide", 50, 3), ("none", 0, 3)]
    empty = spark.createDataFrame([], "id long")
    assert [tuple(r) for r in profile.stage_shapes(("all", empty), steps[:1]).collect()] == [("all", 0, 1), ("even", 0, 1)]


def test_category_path_joins_filled_slots(spark):
    slots = {f"sub_category_{i}": None for i in range(1, 8)}
    rows = [{"poi_id": "b", "name": "B", "cuisine": None, **slots, "sub_category_1": "x", "sub_category_2": "", "sub_category_3": "z"},
            {"poi_id": "a", "name": "A", "cuisine": None, **slots, "sub_category_3": "only"},
            {"poi_id": "c", "name": "C", "cuisine": None, **slots, "sub_category_3": "  "}]
    schema = ", ".join(f"{c} string" for c in rows[0])
    got = profile.category_path_preview(spark.createDataFrame([tuple(r.values()) for r in rows], schema)).collect()
    assert [(r["rank"], r.poi_id, r.path) for r in got] == [(1, "a", "only"), (2, "b", "x | z")]
