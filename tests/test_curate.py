from placekit.operators import curate
from placekit.schemas import RAW_COLUMNS, RAW_SCHEMA


def raw_rows(spark, *dicts):
    rows = [tuple(d.get(c) for c in RAW_COLUMNS) for d in dicts]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def processed(spark, *dicts):
    return curate.process(raw_rows(spark, *dicts)).collect()


def test_base_trims_spaces_only_and_nulls_empty_text(spark):
    df = raw_rows(spark, {"poi_id": "1", "name": "  Cafe\t ", "category": " Shopping",
                          "city": "   ", "state": " mn ", "street": "\tMain "})
    r = curate.curate_base(df).first()
    assert r.name == "Cafe\t"
    assert r.category == "Shopping"
    assert r.city is None
    assert r.state == "MN"
    assert r.street == "\tMain"


def test_base_is_idempotent(spark):
    df = raw_rows(spark, {"poi_id": "1", "name": " a ", "category": "x", "city": " b ",
                          "state": "wi"}, {"poi_id": "2", "name": None, "category": ""})
    once = curate.curate_base(df)
    assert sorted(once.collect()) == sorted(curate.curate_base(once).collect())


def test_address_grades_and_composition(spark):
    rows = processed(
        spark,
        {"poi_id": "1", "name": "a", "category": "x", "house_number": "12", "street": "Oak St",
         "city": "Edina", "state": "MN", "postcode": "55424"},
        {"poi_id": "2", "name": "a", "category": "x", "street": "Oak St", "state": "MN"},
        {"poi_id": "3", "name": "a", "category": "x", "postcode": "55105", "state": "MN"},
    )
    by = {r.poi_id: r for r in rows}
    assert (by["1"].address_completeness, by["1"].full_address) == ("Full",
                                                                     "12 Oak St Edina MN 55424")
    assert (by["2"].address_completeness, by["2"].full_address) == ("Partial", "Oak St  MN")
    assert (by["3"].address_completeness, by["3"].full_address) == ("None", None)


def test_flags_score_and_depth(spark):
    r = processed(spark, {"poi_id": "1", "name": None, "category": "x", "wheelchair": "Yes",
                          "fee": "Yes"})[0]
    assert r.is_wheelchair_accessible == "Y" and r.has_fee == "N"
    assert r.data_quality_score == 0 and r.category_depth == 0
    r = processed(spark, {"poi_id": "1", "name": "n", "category": "x", "phone": "1",
                          "website": "w", "opening_hours": "24/7", "sub_category_1": "a",
                          "sub_category_2": "b", "sub_category_5": "c", "fee": "yes"})[0]
    assert r.data_quality_score == 4 and r.category_depth == 3 and r.has_fee == "Y"


def test_hours_labels_and_late_night(spark):
    cases = {
        None: ("Unknown", "N"), "24/7": ("24/7", "N"), "Mo-Fr 10:00-24:00": ("24/7", "Y"),
        "Mo-Fr 09:00-17:00": ("Weekdays Only", "N"),
        "Mo-Fr 09:00-17:00; Sa off": ("Mon-Sat", "N"),
        "Mo-Su 11:00-02:00": ("Includes Weekends", "Y"),
        "sunrise-sunset": ("Includes Weekends", "N"),
        "Tu-Th 18:00-01:30": ("Other Schedule", "N"),
    }
    rows = processed(spark, *[{"poi_id": str(i), "name": "n", "category": "x",
                               "opening_hours": h} for i, h in enumerate(cases)])
    got = {r.opening_hours: (r.hours_category, r.is_late_night) for r in rows}
    assert got == cases


def test_city_tiers_and_quadrants(spark):
    rows = processed(
        spark,
        {"poi_id": "1", "name": "n", "category": "x", "city": "St. Paul", "latitude": 44.98,
         "longitude": -93.27},
        {"poi_id": "2", "name": "n", "category": "x", "city": "Edina", "latitude": None,
         "longitude": -93.5},
        {"poi_id": "3", "name": "n", "category": "x", "city": "minneapolis", "latitude": 45.0,
         "longitude": -93.3},
        {"poi_id": "4", "name": "n", "category": "x", "latitude": 44.9, "longitude": -93.3},
    )
    by = {r.poi_id: (r.city_tier, r.geo_quadrant) for r in rows}
    assert by == {"1": ("Metro Core", "Northeast"), "2": ("Inner Suburb", "Southeast"),
                  "3": ("Outer Suburb", "Northwest"), "4": ("Unknown", "Southwest")}


def test_business_types_digits_and_lengths(spark):
    names = {"Lincoln Park": "Corporate", "Target Corp": "Corporate", "Target": "National Chain",
             "Autumn Ridge": "Local Brand", "Quiet Cafe": "Independent", None: "Independent"}
    rows = processed(spark, *[{"poi_id": str(i), "name": n, "category": "x"}
                              for i, n in enumerate(names)])
    assert {r.name: r.business_type for r in rows} == names
    rows = processed(spark, *[{"poi_id": str(i), "name": n, "category": "x"} for i, n in
                              enumerate(["7-Eleven", "x" * 10, "x" * 11, "x" * 25, "x" * 26])])
    assert [(r.name_has_number, r.name_length_bucket) for r in sorted(rows, key=lambda r: r.poi_id)] \
        == [("Y", "Short"), ("N", "Short"), ("N", "Medium"), ("N", "Medium"), ("N", "Long")]
    strict = curate.flag_numeric_names(raw_rows(spark, {"poi_id": "1", "name": "7-Eleven"}),
                                       whole_match=True).first()
    assert strict.name_has_number == "N"


def test_cuisine_region_priority(spark):
    rows = processed(
        spark,
        {"poi_id": "1", "name": "n", "category": "x", "sub_category_1": "pizza",
         "sub_category_2": "Sushi"},
        {"poi_id": "2", "name": "n", "category": "x", "sub_category_1": "tex-mex"},
        {"poi_id": "3", "name": "n", "category": "x", "sub_category_1": "park"},
    )
    assert {r.poi_id: r.ethnicity_reference for r in rows} == {"1": "Asian", "2": "American",
                                                              "3": None}


def test_layer_widths(spark):
    df = raw_rows(spark, {"poi_id": "1", "name": "n", "category": "x"})
    b = curate.curate_base(df)
    a = curate.curate_address(b)
    e = curate.curate_enriched(a)
    h = curate.curate_hours(e)
    f = curate.curate_final(h)
    n = curate.curate_names(f)
    p = curate.curate_processed(n)
    assert [len(x.columns) for x in (b, a, e, h, f, n, p, curate.curated_view(f))] == \
        [23, 25, 32, 34, 36, 39, 40, 28]


def test_city_pois_filters(spark):
    df = curate.process(raw_rows(
        spark, {"poi_id": "1", "name": "n", "category": "Food & Drink", "city": "Saint Paul"},
        {"poi_id": "2", "name": "n", "category": "Shopping", "city": "Saint Paul"},
        {"poi_id": "3", "name": "n", "category": "Food & Drink", "city": "St. Paul"}))
    assert curate.city_pois(df, "Saint Paul").count() == 2
    assert curate.city_pois(df, "Saint Paul", "Food & Drink").count() == 1
    assert curate.city_pois(df, None).count() == 0
    assert curate.city_pois(df, "Saint Paul", None).count() == 0
    assert len(curate.city_pois(df, "Saint Paul").columns) == 18


def test_processed_matches_reference_sql(spark, sf001):
    from placekit.plans import catalog
    from placekit.plans.reference_sql import PROCESSED_ROWS_SQL
    from tests.conftest import duck, norm_rows
    got = catalog.processed_layer(spark, sf001).toPandas()
    want = duck(sf001, PROCESSED_ROWS_SQL)
    assert norm_rows(got, got.columns) == norm_rows(want, got.columns)



def test_city_function_from_sql_matches_dataframe(spark, sf0001):
    from placekit.plans import catalog
    processed = catalog.processed_layer(spark, sf0001)
    curate.register_city_function(processed)
    for city, cat in (("Minneapolis", "ALL"), ("Saint Paul", "Food & Drink")):
        via_sql = spark.sql("SELECT * FROM city_pois(:c, :k)", args={"c": city, "k": cat})
        direct = curate.city_pois(processed, city, cat)
        assert via_sql.exceptAll(direct).count() == 0 and direct.exceptAll(via_sql).count() == 0
    assert spark.sql("SELECT * FROM city_pois('Minneapolis', NULL)").count() == 0
