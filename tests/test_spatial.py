import math
import random
from collections.abc import Iterator

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from placekit.functions.geo import haversine_km
from placekit.operators import nearest, spatial
from placekit.operators.nearest import index_places, nearest_lists, nearest_places

PLACE_SCHEMA = ("poi_id string, name string, category string, data_quality_score int, "
                "latitude double, longitude double")


def places_df(spark, rows):
    return spark.createDataFrame(rows, PLACE_SCHEMA)


def requests_df(spark, rows):
    return spark.createDataFrame(
        rows, "request_id long, lat double, lon double, radius_km double, category string")


def test_haversine_one_degree(spark):
    d = spark.range(1).select(haversine_km(F.lit(44.0), F.lit(-93.0), F.lit(45.0),
                                           F.lit(-93.0)).alias("d")).first().d
    assert round(d, 2) == 111.19


def test_radius_uses_unrounded_distance(spark):
    # 30.004 km due north of the origin: rounds to 30.0 but lies outside 30 km.
    dlat = math.degrees(30.004 / 6371.0)
    inside = math.degrees(29.996 / 6371.0)
    p = places_df(spark, [("far", "a", "x", 1, 44.0 + dlat, -93.0),
                          ("near", "b", "x", 1, 44.0 + inside, -93.0)])
    r = requests_df(spark, [(1, 44.0, -93.0, 30.0, "ALL")])
    got = {x.poi_id: x.distance_km for x in spatial.radius_join(r, p, cell_deg=0.25).collect()}
    assert got == {"near": 30.0}


def test_rank_prefers_better_documented_on_equal_rounded_distance(spark):
    a = math.degrees(1.001 / 6371.0)
    b = math.degrees(1.004 / 6371.0)
    p = places_df(spark, [("A", "a", "x", 1, 44.0 + a, -93.0), ("B", "b", "x", 5, 44.0 + b, -93.0)])
    r = requests_df(spark, [(1, 44.0, -93.0, 30.0, "ALL")])
    ranked = spatial.rank_per_request(spatial.radius_join(r, p, cell_deg=0.25), 10).collect()
    assert [x.poi_id for x in sorted(ranked, key=lambda x: x.rank)] == ["B", "A"]


def brute_pairs(spark, requests, places, zero_is_missing=True):
    """Every request paired with every place, measured and filtered: the slow oracle."""
    pl = places.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    if zero_is_missing:
        pl = pl.where((F.col("latitude") != 0) & (F.col("longitude") != 0))
    j = requests.crossJoin(pl)
    d = haversine_km(F.col("lat"), F.col("lon"), F.col("latitude"), F.col("longitude"))
    j = j.where((F.col("req_cat") == F.col("cat")) | (F.col("req_cat") == "ALL"))
    return (j.withColumn("_d", d).where(F.col("_d") <= F.col("radius_km"))
            .select("request_id", "poi_id", F.round("_d", 2).alias("distance_km")))


def odd_world(spark):
    """Places and requests around the poles, the antimeridian, the equator and the metro,
    with repeated rows and missing or zero coordinates."""
    pts = []
    i = 0
    for lat in (-89.9, -60.0, -0.05, 0.0, 0.05, 44.98, 45.0, 60.0, 89.95):
        for lon in (-179.99, -179.9, -93.27, -93.2, 0.0, 0.1, 179.9, 179.99):
            pts.append((f"p{i}", f"name{i % 7}", ["A", "B"][i % 2], i % 6, lat, lon))
            i += 1
    pts += [("dup", "same", "A", 3, 44.98, -93.2), ("dup", "same", "A", 3, 44.98, -93.2),
            ("nolat", "x", "A", 1, None, -93.0), ("zero", "x", "A", 1, 0.0, 0.0)]
    reqs = [(1, 89.9, 0.0, 100.0, "ALL"), (2, 0.0, 179.95, 30.0, "ALL"),
            (3, -89.95, 45.0, 100.0, "B"), (4, 44.98, -93.25, 30.0, "ALL"),
            (5, 0.0, -179.95, 100.0, "A"), (6, 60.0, 179.95, 100.0, "ALL"),
            (7, 10.0, 10.0, 30.0, "ALL")]
    return places_df(spark, pts), requests_df(spark, reqs)


def test_grid_join_equals_brute_force(spark):
    places, reqs = odd_world(spark)
    got = spatial.radius_join(reqs, places, cell_deg=0.25, bucket_side=2) \
        .select("request_id", "poi_id", "distance_km")
    brute = brute_pairs(spark, reqs.withColumnRenamed("category", "req_cat"),
                        places.withColumnRenamed("category", "cat"))
    assert got.count() == brute.count()
    assert got.exceptAll(brute).count() == 0 and brute.exceptAll(got).count() == 0


@pytest.mark.parametrize("k", [1, 3, 1000])
def test_nearest_places_equals_full_ranking(spark, k):
    places, reqs = odd_world(spark)
    full = spatial.rank_per_request(spatial.radius_join(reqs, places, cell_deg=1.0), k)
    found = nearest_places(reqs, places, k)
    cols = ["request_id", "rank", "poi_id", "name", "data_quality_score", "distance_km"]
    a, b = full.select(cols), found.select(cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_nearest_places_in_crowds_and_empty_land(spark):
    chance = random.Random(4)
    # Half of all places stand at one point, others around it, and a few far away.
    spots = [(44.9, -93.2)] * 300 + [(44.9 + chance.gauss(0, 0.02), -93.2 + chance.gauss(0, 0.02)) for _ in range(250)] + \
        [(44.9 + chance.uniform(-2, 2), -93.2 + chance.uniform(-2, 2)) for _ in range(50)]
    places = places_df(spark, [(f"p{n % 590}", f"n{n % 3}", "AB"[n % 2], n % 6, *spot) for n, spot in enumerate(spots)])
    reqs = requests_df(spark, [(n, 44.9 + chance.gauss(0, 0.1 * (n % 9)), -93.2 + chance.gauss(0, 0.1 * (n % 9)),
                                chance.choice([30.0, 100.0]), chance.choice(["ALL", "ALL", "A", "none"]))
                               for n in range(120)])
    for k in (7, 40):
        full = spatial.rank_per_request(spatial.radius_join(reqs, places, cell_deg=0.25), k)
        found = nearest_places(reqs, places, k)
        cols = ["request_id", "rank", "poi_id", "name", "data_quality_score", "distance_km"]
        assert full.select(cols).exceptAll(found.select(cols)).count() == 0 and found.count() == full.count()


def test_no_requests_and_no_places(spark):
    places, reqs = odd_world(spark)
    assert nearest_places(reqs.limit(0), places).count() == 0
    assert nearest_places(reqs, places.limit(0)).count() == 0


def test_nearby_pois_is_a_ranked_top_k(spark, sf0001):
    from placekit.plans import catalog
    df = catalog.nearby_pois(spark, sf0001)
    rows = df.collect()
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
    assert all(r.distance_km <= 100 for r in rows)
    keys = [(r.distance_km, -r.data_quality_score) for r in rows]
    assert keys == sorted(keys)


def test_nearby_pois_pushes_box_filter_to_scan(spark, sf0001):
    from placekit.plans import catalog
    plan = catalog.nearby_pois(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThanOrEqual(latitude" in plan
    assert "CartesianProduct" not in plan and "PythonUDF" not in plan


def test_search_broadcasts_no_copied_rows(spark, capsys):
    # Places around (10, 20), asked for from the middle of them.
    places = spark.createDataFrame([(f"p{i}", "n", "A", 1, 10 + i / 1000, 20.0) for i in range(30)],
                                   "poi_id string, name string, category string, data_quality_score int, latitude double, longitude double")
    reqs = spark.createDataFrame([(1, 10.0, 20.0, 50.0, "ALL"), (2, -40.0, 20.0, 50.0, "ALL")],
                                 "request_id long, lat double, lon double, radius_km double, category string")
    lists = nearest_lists(reqs, index_places(places), 3, ("poi_id",), ("lat",))
    assert sorted((r.request_id, r.lat, [(p.rank, p.poi_id) for p in r.places]) for r in lists.collect()) == [
        (1, 10.0, [(1, "p0"), (2, "p1"), (3, "p2")]), (2, -40.0, [])]
    lists.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_requests_that_share_a_list_are_answered_in_slices():
    requests = [{"request_id": n, "lat": 10.0, "lon": 20.0, "reach_km": 5.0} for n in range(250)]
    places = [{"place_no": n, "latitude": 10 + n / 1000, "longitude": 20.0, "name": f"n{n}"} for n in range(4)]
    group = pa.RecordBatch.from_pydict({
        "request": pa.array(requests + [None] * len(places)), "place": pa.array([None] * len(requests) + places)})
    answers = list(nearest._ranker(2, ["request_id"], ["name"])(iter([group.slice(0, 251), group.slice(251)])))
    assert [len(a) for a in answers] == [100, 100, 50]
    rows = [r for a in answers for r in a.to_pylist()]
    assert [r["request_id"] for r in rows] == list(range(250))
    assert all([p["name"] for p in r["places"]] == ["n0", "n1"] for r in rows)


def sent_places(monkeypatch, reqs, index) -> int:
    """How many places the search sends to lists of places, counting each as often as it is sent."""
    def counter(*_):
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sent = sum(len(b) - b.column("place").null_count for b in batches)
            yield pa.RecordBatch.from_pydict({"request_id": pa.array([sent], pa.int64()), "places": pa.array([None], answer)})
        return count
    answer = pa.list_(pa.struct([("rank", pa.int32()), ("poi_id", pa.string()), ("distance_km", pa.float64())]))
    monkeypatch.setattr(nearest, "_ranker", counter)
    return nearest_lists(reqs, index, 1000, ("poi_id",)).agg(F.sum("request_id")).first()[0]


def test_requests_of_different_reach_share_lists_of_places(spark, monkeypatch):
    chance = random.Random(5)

    def spot():
        return 44.5 + chance.random() / 10, -93.5 + chance.random() / 10
    places = places_df(spark, [(f"p{n}", "n", "A", 1, *spot()) for n in range(500)])
    reqs = requests_df(spark, [(n, *spot(), 2.0 ** (n % 7 - 2), "ALL") for n in range(70)])

    sent = sent_places(monkeypatch, reqs, index_places(places))
    # Seven reaches fall on three levels of cells, and each level sends a place about twice at most.
    assert 500 <= sent <= 3 * 2 * 500


def test_places_near_no_request_are_not_sent(spark, monkeypatch):
    # Two requests in opposite corners of one cell that is full of places.
    places = places_df(spark, [(f"p{n}", "n", "A", 1, 44.475 + n // 20 * 0.004, -93.513 + n % 20 * 0.004) for n in range(400)])
    reqs = requests_df(spark, [(1, 44.475, -93.513, 1.0, "ALL"), (2, 44.551, -93.437, 1.0, "ALL")])
    index = index_places(places)
    assert [len(r.places) for r in nearest_lists(reqs, index, 1000, ("poi_id",)).collect()] == [9, 9]
    assert 0 < sent_places(monkeypatch, reqs, index) < 200


def test_search_broadcasts_no_row_per_request_and_no_text_keys(spark, monkeypatch):
    places, plans = places_df(spark, [(f"p{n}", "n", "A", 1, 10 + n / 1000, 20.0) for n in range(30)]), []
    reqs = requests_df(spark, [(n, 10.0, 20.0, 50.0, "ALL") for n in range(40)])
    index, parquet_store = index_places(places), nearest.parquet_store

    def recorded(*args):
        def store(df, keep=parquet_store(*args)):
            df.collect()  # only then is the plan final
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return keep(df)
        return store
    monkeypatch.setattr(nearest, "parquet_store", recorded)
    assert nearest_lists(reqs, index, 3, ("poi_id",)).where("size(places) = 3").count() == 40
    broadcast = [line for plan in plans for line in plan.splitlines() if "BroadcastHashJoin" in line]
    assert not [line for line in broadcast if "[request_id#" in line or "[kind#" in line]


def test_more_places_make_more_tasks(spark, monkeypatch):
    places = places_df(spark, [(f"p{n}", "n", "A", 1, 10 + n / 1000, 20.0) for n in range(300)])
    reqs = requests_df(spark, [(n, 10.0 + n / 100, 20.0, 50.0, "ALL") for n in range(20)])
    monkeypatch.setattr(nearest, "ROWS_PER_TASK", 10, raising=False)
    lists = nearest_lists(reqs, index_places(places), 3, ("poi_id",))
    assert lists.rdd.getNumPartitions() >= 32 > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert lists.where("size(places) = 3").count() == 20
