import pytest

from placekit.operators import reports
from placekit.plans import catalog
from placekit.plans import reference_sql as sql
from tests.conftest import duck, norm_rows

CASES = [
    (catalog.postcode_categories, sql.POSTCODE_CATEGORIES_SQL),
    (catalog.food_diversity, sql.FOOD_DIVERSITY_SQL),
    (catalog.city_quality, sql.CITY_QUALITY_SQL),
    (catalog.city_category_pivot, sql.CITY_CATEGORY_PIVOT_SQL),
    (catalog.category_counts, sql.CATEGORY_COUNTS_SQL),
    (catalog.category_tier_density, sql.CATEGORY_TIER_DENSITY_SQL),
    (catalog.quality_distribution, sql.QUALITY_DISTRIBUTION_SQL),
    (catalog.dashboard_scorecards, sql.DASHBOARD_SCORECARDS_SQL),
    (catalog.label_breakdowns, sql.LABEL_BREAKDOWNS_SQL),
    (catalog.nearby_pois, sql.NEARBY_POIS_SQL),
    (catalog.element_centers, sql.ELEMENT_CENTERS_SQL),
    (catalog.raw_cities_covered, sql.RAW_CITIES_COVERED_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf001, job, statement):
    got = job(spark, sf001).toPandas()
    want = duck(sf001, statement)
    assert norm_rows(got, got.columns) == norm_rows(want, got.columns)


def test_pivot_cells_sum_to_total(spark, sf001):
    rows = catalog.city_category_pivot(spark, sf001).collect()
    for r in rows:
        assert sum(r[c] for c in r.asDict() if c not in ("city", "total_pois")) <= r.total_pois


def test_top_food_cities_ranked(spark, sf001):
    rows = sorted(catalog.top_food_cities(spark, sf001).collect(), key=lambda r: r.rank)
    assert len(rows) == 10
    assert [(-r.food_and_drink, r.city) for r in rows] == \
        sorted((-r.food_and_drink, r.city) for r in rows)


def test_food_totals_add_up_per_region(spark):
    table = spark.createDataFrame([("Asian", 2), ("Asian", 3), ("European", 5), ("African", 1)],
                                  "ethnicity_reference string, total_venues long")
    assert [tuple(r) for r in reports.food_culture_totals(table).collect()] == [
        ("Asian", 5), ("European", 5), ("African", 1)]


def test_late_night_and_cuisine_venues_come_in_id_order(spark):
    rows = [(str(i), f"n{i}", "Edina", "Food & Drink", "24/7", "s", None, "Asian" if i % 2 else "European",
             "Y" if i % 3 else "N") for i in (5, 1, 4, 3, 2)]
    places = spark.createDataFrame(rows, "poi_id string, name string, city string, category string, opening_hours string, "
                                         "sub_category_1 string, sub_category_2 string, ethnicity_reference string, is_late_night string")
    assert [(r["rank"], r.poi_id) for r in reports.late_night_venues(places, 3).collect()] == [(1, "1"), (2, "2"), (3, "4")]
    assert [(r["rank"], r.poi_id) for r in reports.cuisine_venues(places).collect()] == [(1, "1"), (2, "3"), (3, "5")]


def test_listings_with_and_without_a_limit(spark, sf0001):
    processed = catalog.processed_layer(spark, sf0001)
    listings = (("Minneapolis", "ALL", None, ("-data_quality_score", "name"), 4),
                ("Minneapolis", "ALL", None, ("-data_quality_score", "name"), None))
    got = reports.city_listing(processed, listings).toPandas().sort_values(["listing", "rank"])
    cut, whole = (got[got.listing == i].drop(columns="listing").values.tolist() for i in (1, 2))
    assert len(whole) == processed.where("city = 'Minneapolis'").count() > 4
    assert cut == whole[:4] and [r[0] for r in whole] == list(range(1, len(whole) + 1))
    scores = [r[-1] for r in whole]
    assert scores == sorted(scores, reverse=True)
