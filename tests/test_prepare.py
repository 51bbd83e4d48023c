from placekit.operators import prepare
from placekit.schemas import EXTRACT_COLUMNS, NAMED_COLUMNS


def extract_df(spark, rows):
    """rows: dicts of extract fields plus source_rank and line_no; missing fields are ''."""
    cols = list(EXTRACT_COLUMNS) + ["source_rank", "line_no"]
    data = [tuple(r.get(c, "" if c in EXTRACT_COLUMNS else 0) for c in cols) for r in rows]
    schema = ", ".join(f"{c} string" for c in EXTRACT_COLUMNS) + ", source_rank int, line_no long"
    return spark.createDataFrame(data, schema)


def named_df(spark, rows):
    schema = ", ".join(f"{c} string" for c in NAMED_COLUMNS)
    return spark.createDataFrame([tuple(r.get(c) for c in NAMED_COLUMNS) for r in rows], schema)


def test_merge_keeps_first_by_file_then_line(spark):
    df = extract_df(spark, [
        {"osm_id": "7", "name": "second file", "source_rank": 1, "line_no": 1},
        {"osm_id": "7", "name": "first file", "source_rank": 0, "line_no": 5},
        {"osm_id": "7", "name": "first file later", "source_rank": 0, "line_no": 9},
        {"osm_id": "", "name": "no id", "source_rank": 0, "line_no": 1},
        {"osm_id": "8", "name": "", "amenity": " cafe ", "source_rank": 2, "line_no": 3},
    ])
    out = {r.osm_id: r for r in prepare.merge_extracts(df).collect()}
    assert set(out) == {"7", "8"}
    assert out["7"].name == "first file"
    assert out["8"].name is None and out["8"].amenity == " cafe "


def test_drop_unnamed_and_audit(spark):
    df = extract_df(spark, [
        {"osm_id": "1", "name": " \t", "source_rank": 0, "line_no": 1},
        {"osm_id": "2", "name": " ", "source_rank": 0, "line_no": 2},
        {"osm_id": "3", "name": " Kept ", "source_rank": 0, "line_no": 3},
        {"osm_id": "4", "source_rank": 0, "line_no": 4},
    ])
    merged = prepare.merge_extracts(df)
    kept = prepare.drop_unnamed(merged).collect()
    assert [r.name for r in kept] == [" Kept "]
    assert len(prepare.drop_unnamed(merged).columns) == 21
    a = prepare.cleaning_audit(merged).first()
    assert (a.rows_in, a.dropped_no_name, a.rows_out) == (4, 3, 1)


def test_phone_postcode_state_normalization(spark):
    rows = [
        {"osm_id": "1", "name": "n", "phone": "(612) 555-0142", "addr_postcode": "55105-1234",
         "addr_state": None},
        {"osm_id": "2", "name": "n", "phone": "+1 612 555 0142", "addr_postcode": "MN 55105",
         "addr_state": "minnesota"},
        {"osm_id": "3", "name": "n", "phone": " 555-0142 ", "addr_state": "wi"},
        {"osm_id": "4", "name": "n", "phone": "612-555-0142;612-555-0143", "addr_state": "  "},
        # Arabic-Indic digits are digits too (made-up number for the test).
        {"osm_id": "5", "name": "n", "phone": "٦١٢٥٥٥٠١٤٢"},
    ]
    out = {r.poi_id: r for r in prepare.classify_rows(named_df(spark, rows)).collect()}
    assert out["1"].phone == "+1-612-555-0142" and out["2"].phone == "+1-612-555-0142"
    assert out["3"].phone == "555-0142"
    assert out["4"].phone == "612-555-0142;612-555-0143"
    assert out["5"].phone == "+1-٦١٢-٥٥٥-٠١٤٢"
    assert (out["1"].postcode, out["2"].postcode) == ("55105", "MN 55105")
    assert [out[k].state for k in "1234"] == ["MN", "MN", "WI", "MN"]


def test_category_and_slots(spark):
    rows = [
        {"osm_id": "1", "name": "n", "amenity": "bench", "shop": "bakery"},
        {"osm_id": "2", "name": "n", "amenity": "cafe", "cuisine": "thai;lao"},
        {"osm_id": "3", "name": "n", "shop": "car_repair"},
        {"osm_id": "4", "name": "n", "amenity": " Cafe "},
        {"osm_id": "5", "name": "n"},
    ]
    out = {r.poi_id: r for r in prepare.classify_rows(named_df(spark, rows)).collect()}
    assert (out["1"].category, out["1"].sub_category_1, out["1"].sub_category_2) == \
        ("Grocery & Food", "bench", "bakery")
    assert (out["2"].category, out["2"].sub_category_1, out["2"].sub_category_2) == \
        ("Food & Drink", "cafe", "thai")
    assert (out["3"].category, out["3"].sub_category_1) == ("Other", "car_repair")
    assert (out["4"].category, out["4"].sub_category_1) == ("Other", "Cafe")
    assert (out["5"].category, out["5"].sub_category_1, out["5"].sub_category_2) == \
        ("Other", None, None)


def classified_df(spark, rows):
    from placekit.schemas import CLASSIFIED_COLUMNS
    schema = ", ".join(f"{c} {'double' if c in ('latitude', 'longitude') else 'string'}"
                       for c in CLASSIFIED_COLUMNS)
    return spark.createDataFrame([tuple(r.get(c) for c in CLASSIFIED_COLUMNS) for r in rows],
                                 schema)


def test_cuisine_expansion_and_audit(spark):
    rows = [
        {"poi_id": "1", "sub_category_1": "cafe", "sub_category_2": "thai",
         "cuisine": "thai; lao;;lao"},
        {"poi_id": "2", "sub_category_1": "ice_cream", "sub_category_2": "ice_cream",
         "cuisine": "ice_cream"},
        {"poi_id": "3", "sub_category_1": "deli", "cuisine": "a;b;c;d;e;f"},
        {"poi_id": "4", "sub_category_1": "park", "cuisine": None},
    ]
    df = classified_df(spark, rows)
    out = {r.poi_id: [r[f"sub_category_{i}"] for i in range(1, 8)]
           for r in prepare.expand_cuisines(df).collect()}
    assert out["1"] == ["cafe", "thai", "lao", None, None, None, None]
    assert out["2"] == ["ice_cream", None, None, None, None, None, None]
    assert out["3"] == ["deli", "a", "b", "c", "d", "e", None]
    assert out["4"] == ["park", None, None, None, None, None, None]
    a = prepare.expansion_audit(df).first()
    assert (a.sub2_cleared, a.pushed_up, a.sub3_filled, a.sub4_filled, a.sub5_plus) == \
        (1, 1, 2, 1, 1)


def test_element_centers_ignore_repeats(spark):
    pts = spark.createDataFrame(
        [("way", 1, 0, 45.0, -93.0), ("way", 1, 1, 45.2, -93.4), ("way", 1, 2, 45.0, -93.0),
         ("way", 1, 2, 45.0, -93.0), ("node", 1, 0, 1.0, 1.0)],
        "type string, id long, seq int, lat double, lon double")
    out = {(r.type, r.id): (r.center_lat, r.center_lon)
           for r in prepare.element_centers(pts).collect()}
    assert out[("way", 1)] == (45.1, -93.2)
    assert out[("node", 1)] == (1.0, 1.0)


def test_extract_themes(spark):
    els = spark.createDataFrame([
        (1, "node", 44.9, -93.2, {"amenity": "pub", "name": "A"}),
        (2, "node", 44.9, -93.2, {"amenity": "public_bookcase"}),
        (3, "node", 50.0, -93.2, {"amenity": "cafe"}),
        (4, "way", None, None, {"shop": "car_repair", "leisure": "park"}),
        (4, "way", None, None, {"shop": "car_repair", "leisure": "park"}),
        (5, "node", 44.9, -93.2, {"building": "yes"}),
        (1, "way", None, None, {"tourism": "museum"}),
    ], "id long, type string, lat double, lon double, tags map<string,string>")
    pts = spark.createDataFrame([("way", 4, 0, 44.8, -93.0), ("way", 4, 1, 44.9, -93.1)],
                                "type string, id long, seq int, lat double, lon double")
    out = prepare.extract_themes(els, pts).collect()
    got = sorted((r.theme, r.osm_type, r.osm_id) for r in out)
    assert got == [("food_drink", "node", 1), ("food_drink", "node", 2),
                   ("leisure", "way", 4), ("shops", "way", 4)]
    way = [r for r in out if r.osm_type == "way"][0]
    assert abs(way.osm_lat - 44.85) < 1e-12 and abs(way.osm_lon + 93.05) < 1e-12
    assert [r for r in out if r.osm_id == 1][0].name == "A"
