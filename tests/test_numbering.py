"""Numbering whole tables in order, and the city listings that rely on it."""

from pyspark.sql import functions as F

from placekit.operators.numbering import number_rows
from placekit.operators.reports import city_listing
from placekit.schemas import PROCESSED_COLUMNS
from placekit.session import parquet_store


def test_numbers_follow_the_order_over_many_tasks(spark):
    values = [None if n % 50 == 0 else (n * 7919) % 1000 for n in range(3000)]
    rows = spark.createDataFrame([(v, n) for n, v in enumerate(values)], "v int, n int").repartition(7)
    got = number_rows(rows, [F.desc_nulls_last("v"), F.asc("n")], "place", parquet_store(spark, "test-numbers"), first=0)
    expected = sorted(enumerate(values), key=lambda x: (x[1] is None, -(x[1] or 0), x[0]))
    assert [(r.n, r.v) for r in got.orderBy("place").collect()] == expected
    assert [r.place for r in got.orderBy("place").collect()] == list(range(3000))
    assert number_rows(rows.limit(0), [F.asc("v")], "place", parquet_store(spark, "test-numbers")).count() == 0


def test_city_listings(spark):
    def place(poi_id, name, **values):
        known = {"poi_id": poi_id, "name": name, "city": "Minneapolis", "category": "Food & Drink", "data_quality_score": 3,
                 "is_late_night": "N", "ethnicity_reference": "Asian", **values}
        return tuple(known.get(c) for c in PROCESSED_COLUMNS)

    kinds = {"latitude": "double", "longitude": "double", "data_quality_score": "int", "category_depth": "int"}
    table = spark.createDataFrame([place("3", "B"), place("2", "A", is_late_night="Y"), place("1", None, is_late_night="Y"),
                                   place("4", "A", is_late_night="Y"), place("5", "C", city="Saint Paul"),
                                   place("6", "C", city="Saint Paul", ethnicity_reference="Latin")],
                                  ", ".join(f"{c} {kinds.get(c, 'string')}" for c in PROCESSED_COLUMNS))
    got = {(r.listing, r.rank, r.poi_id) for r in city_listing(table).collect()}
    assert {x for x in got if x[0] >= 4} == {(4, 1, "2"), (4, 2, "4"), (4, 3, "1"), (5, 1, "5")}
