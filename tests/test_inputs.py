"""Inputs that readers and searches must take as they come. All rows are made up for the tests."""

import math

from placekit.operators.grounding import lookup_names
from placekit.operators.profile import preview
from placekit.operators.reports import city_tier_quality
from placekit.operators.spatial import radius_join
from placekit.schemas import EXTRACT_COLUMNS, EXTRACT_HEADER, RAW_COLUMNS
from placekit.sources.csv_files import read_extracts
from placekit.sources.raw_load import parse_records


def _write(path, *ids):
    path.parent.mkdir(parents=True, exist_ok=True)
    rows = [",".join([i] + [""] * (len(EXTRACT_COLUMNS) - 1)) for i in ids]
    path.write_text("\n".join([",".join(EXTRACT_HEADER), *rows]) + "\n")
    return str(path)


def test_extract_paths_with_spaces_folders_and_common_endings(spark, tmp_path):
    spaced = _write(tmp_path / "a b" / "x.csv", "1", "2")
    _write(tmp_path / "folder" / "one.csv", "3")
    _write(tmp_path / "folder" / "two.csv", "4")
    short = _write(tmp_path / "x.csv", "5")
    longer = _write(tmp_path / "more" / "x.csv", "6")
    paths = [spaced, str(tmp_path / "folder"), str(tmp_path / "missing.csv"), short, longer, f"file://{short}"]
    rows = read_extracts(spark, paths).select("source_rank", "osm_id", "line_no").collect()
    assert sorted(map(tuple, rows)) == [(0, "1", 1), (0, "2", 2), (1, "3", 1), (1, "4", 1), (3, "5", 1), (4, "6", 1)]


def test_very_long_quoted_fields_are_rejected_and_others_load(spark):
    def line(name):
        return ",".join(["1", "44.9", "-93.2", name] + [""] * (len(RAW_COLUMNS) - 4))

    lines = [line('"' + "x" * 100_000 + '"'), line('"' + '""' * 50_000 + '"'), line('"A ""b"", c"')]
    df = spark.createDataFrame([("f", i + 2, text) for i, text in enumerate(lines)],
                               "file_name string, line_no long, line string")
    rows = {r.line_no: (r.reason, r.name) for r in parse_records(df).collect()}
    assert rows[2][0] == rows[3][0] == "too_long"
    assert rows[4] == (None, 'A "b", c')


def test_latitudes_beyond_the_poles_match_measuring_every_pair(spark):
    requests = [(i, lat, lon, 700.0, "ALL") for i, (lat, lon) in enumerate(
        [(95.0, 10.0), (500.0, 20.0), (1e7, 30.0), (-93.0, 0.0), (45.0, 7.0)])]
    places = [(f"{lat}/{lon}", float(lat), float(lon), "Nature") for lat in range(-90, 91, 5) for lon in range(-180, 180, 15)]

    def distance(lat1, lon1, lat2, lon2):
        a, b, c, d = map(math.radians, (lat1, lat2, lat2 - lat1, lon2 - lon1))
        h = math.sin(c / 2) ** 2 + math.cos(a) * math.cos(b) * math.sin(d / 2) ** 2
        return 2 * 6371 * math.asin(math.sqrt(min(1, max(0, h))))

    found = radius_join(spark.createDataFrame(requests, "request_id long, lat double, lon double, radius_km double, category string"),
                        spark.createDataFrame(places, "poi_id string, latitude double, longitude double, category string"),
                        zero_is_missing=False, place_columns=["poi_id"])
    assert {(r.request_id, r.poi_id) for r in found.select("request_id", "poi_id").collect()} == {
        (i, p) for i, lat, lon, r, _ in requests for p, a, b, _ in places if distance(lat, lon, a, b) <= r}


def test_an_empty_name_is_contained_in_every_clicked_name(spark):
    ranked = spark.createDataFrame([(1, 1, "a", ""), (1, 2, "b", "Cafe Uno"), (1, 3, "c", None)],
                                   "request_id long, rank int, poi_id string, name string")
    mentions = spark.createDataFrame([(1, "cafe uno"), (1, "cafe")], "request_id long, mention string")
    assert {tuple(r) for r in lookup_names(mentions, ranked).collect()} == {(1, "cafe uno", 2, "b"), (1, "cafe", 1, "a")}


def test_preview_orders_filters_and_ranks(spark):
    table = spark.createDataFrame([("b", 1), ("a", 2), ("a", 1), (None, 0), ("a", 1)], "k string, v int")
    assert [tuple(r) for r in preview(table, n=3).collect()] == [(1, "a", 1), (2, "a", 1), (3, "a", 2)]
    assert [tuple(r) for r in preview(table, columns=["k"], where="v < 2").collect()] == [
        (1, "a"), (2, "a"), (3, "b"), (4, None)]


def test_tier_shares(spark):
    rows = spark.createDataFrame([("Core", 5), ("Core", 5), ("Core", 1), ("Unknown", 0)],
                                 "city_tier string, data_quality_score int")
    assert {tuple(r) for r in city_tier_quality(rows).collect()} == {
        ("Core", 5, 2, 2 / 3), ("Core", 1, 1, 1 / 3), ("Unknown", 0, 1, 1.0)}
