import pytest

from placekit.plans import catalog, layers
from placekit.session import work_folder

WIDTHS = {"base": 23, "address": 25, "enriched": 32, "hours": 34, "final": 36, "names": 39, "processed": 40}


@pytest.fixture(scope="module")
def database(spark):
    layers.create_schemas(spark, work_folder(spark, "test-warehouse"), ("t_stored",))
    return "t_stored"


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("name", ["base", "processed"])
def test_curated_table_is_stored_tagged_and_replaced_by_a_rerun(spark, sf0001, database, name):
    raw = catalog._raw(spark, sf0001)
    for _ in range(2):
        layers.store_curated(raw, database, name)
        stored = spark.table(f"{database}.{name}")
        assert same_rows(stored, getattr(catalog, f"{name}_layer")(spark, sf0001))
        assert len(stored.columns) == WIDTHS[name]
        assert layers.table_tags(spark, f"{database}.{name}") == layers.DEFAULT_TAG


def test_unknown_table_is_refused(spark, sf0001, database):
    with pytest.raises(ValueError):
        layers.store_curated(catalog._raw(spark, sf0001), database, "other")


def test_view_follows_the_stored_final_table(spark, sf0001, database):
    raw = catalog._raw(spark, sf0001)
    layers.store_curated(raw, database, "final")
    view = layers.publish_view(spark, database)
    assert len(view.columns) == 28 and view.count() == raw.count()
    layers.store_curated(raw.limit(3), database, "final")
    assert spark.table(f"{database}.curated_view").count() == 3


def test_summary_is_stored_with_its_pivot(spark, sf0001, database):
    summary = layers.store_aggregate(catalog.processed_layer(spark, sf0001), database, "city_summary")
    pivot = spark.table(f"{database}.city_category_pivot")
    assert same_rows(summary, pivot.drop("services", "other"))
    assert layers.table_tags(spark, f"{database}.city_summary") == layers.DEFAULT_TAG
