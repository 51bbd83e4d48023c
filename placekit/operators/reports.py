"""Aggregate reports over the processed table: the aggregate layer and dashboard tiles.

All of them are plain hash aggregations. Spark computes a partial aggregate
per input partition before the shuffle, so a hot group (one city holding a
third of all places) costs one row per partition on the wire, not a third of
the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.rules import CATEGORY_COLUMNS, NO_ETHNICITY_LABEL, TWIN_CITIES, Region
from ..functions.text import half_up_ratio
from ..session import parquet_store
from .numbering import number_rows


def _ranked(df: DataFrame, order, n: int | None) -> DataFrame:
    """Keep the first n rows in `order` and number them from 1 as `rank`.

    The limit runs first (a top-k that never sorts the whole input), so the
    window that numbers the survivors sees at most n rows. Without a limit, the
    rows are numbered range by range, each in a task of its own.
    """
    if n is None:
        ranked = number_rows(df, list(order), "rank", parquet_store(df.sparkSession, "ranked"))
        return ranked.withColumn("rank", F.col("rank").cast("int"))
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def postcode_categories(processed: DataFrame, postcode: str | None = None,
                        region: Region = TWIN_CITIES) -> DataFrame:
    """Places per category within one postcode (exact match after base cleaning)."""
    code = region.home_postcode if postcode is None else postcode
    return (processed.where(F.col("postcode") == F.lit(code))
            .groupBy("category").agg(F.count(F.lit(1)).alias("total_pois"))
            .orderBy(F.desc("total_pois"), F.asc("category")))


def food_diversity(processed: DataFrame, cities=None,
                   categories=("Food & Drink", "Grocery & Food"),
                   region: Region = TWIN_CITIES) -> DataFrame:
    """Cuisine-region mix of food venues in the home city: count and mean quality."""
    cities = region.home_cities if cities is None else tuple(cities)
    label = F.coalesce(F.col("ethnicity_reference"), F.lit(NO_ETHNICITY_LABEL))
    return (processed
            .where(F.col("city").isin(*cities) & F.col("category").isin(*categories))
            .groupBy(label.alias("ethnicity_reference"))
            .agg(F.count(F.lit(1)).alias("total_venues"),
                 F.sum("data_quality_score").alias("_score_sum"))
            .select("ethnicity_reference", "total_venues",
                    half_up_ratio(F.col("_score_sum"), F.col("total_venues"))
                    .alias("avg_data_quality_score"))
            .orderBy(F.desc("total_venues"), F.asc("ethnicity_reference")))


def city_quality(processed: DataFrame, n: int = 10) -> DataFrame:
    """Quality statistics of the n cities with the most places (ties by city name)."""
    stats = (processed.where(F.col("city").isNotNull()).groupBy("city").agg(
        F.count(F.lit(1)).alias("total_pois"),
        F.sum("data_quality_score").alias("_score_sum"),
        F.min("data_quality_score").cast("int").alias("min_data_quality_score"),
        F.max("data_quality_score").cast("int").alias("max_data_quality_score"),
        F.sum("category_depth").alias("_depth_sum"),
    ))
    out = stats.select(
        "city", "total_pois",
        half_up_ratio(F.col("_score_sum"), F.col("total_pois")).alias("avg_data_quality_score"),
        "min_data_quality_score", "max_data_quality_score",
        half_up_ratio(F.col("_depth_sum"), F.col("total_pois")).alias("avg_category_depth"),
    )
    return out.orderBy(F.desc("total_pois"), F.asc("city")).limit(n)


def city_category_pivot(processed: DataFrame) -> DataFrame:
    """Per city: total places and a zero-filled count for each of the 14 categories."""
    counts = [F.count_if(F.col("category") == F.lit(label)).alias(col)
              for label, col in CATEGORY_COLUMNS]
    return (processed.where(F.col("city").isNotNull()).groupBy("city")
            .agg(F.count(F.lit(1)).alias("total_pois"), *counts))


def city_summary(pivot: DataFrame) -> DataFrame:
    """The city pivot without the services and other columns."""
    return pivot.drop("services", "other")


def category_counts(processed: DataFrame) -> DataFrame:
    """Places per category, largest first."""
    return (processed.groupBy("category").agg(F.count(F.lit(1)).alias("total_pois"))
            .orderBy(F.desc("total_pois"), F.asc("category")))


def category_tier_density(processed: DataFrame) -> DataFrame:
    """Places per category and city tier, leaving out unknown cities."""
    return (processed.where(F.col("city_tier") != "Unknown")
            .groupBy("category", "city_tier").agg(F.count(F.lit(1)).alias("total_pois"))
            .orderBy(F.desc("total_pois"), "category", "city_tier"))


def quality_distribution(processed: DataFrame, ascending: bool = True) -> DataFrame:
    """Places at each data quality score."""
    order = F.asc("data_quality_score") if ascending else F.desc("data_quality_score")
    return (processed.groupBy("data_quality_score")
            .agg(F.count(F.lit(1)).alias("total_pois")).orderBy(order))


def city_tier_quality(processed: DataFrame) -> DataFrame:
    """Places at each data quality score within each city tier, and their share of the tier."""
    counts = processed.groupBy("city_tier", "data_quality_score").agg(F.count(F.lit(1)).alias("total_pois"))
    tier = F.sum("total_pois").over(Window.partitionBy("city_tier"))
    return counts.withColumn("tier_share", F.col("total_pois") / tier)


def food_culture_totals(diversity: DataFrame) -> DataFrame:
    """Total food venues per cuisine region, from the food diversity table."""
    return (diversity.groupBy("ethnicity_reference")
            .agg(F.sum("total_venues").cast("long").alias("total_venues"))
            .orderBy(F.desc("total_venues"), F.asc("ethnicity_reference")))


def top_food_cities(pivot: DataFrame, n: int = 10) -> DataFrame:
    """The n cities with the most Food & Drink places, ranked."""
    ranked = _ranked(pivot.select("city", "food_and_drink"),
                     [F.desc("food_and_drink"), F.asc("city")], n)
    return ranked.select("rank", "city", "food_and_drink")


def dashboard_scorecards(processed: DataFrame) -> DataFrame:
    """The four headline numbers in one scan: places, cities, food venues, quality."""
    agg = processed.agg(
        F.count(F.lit(1)).alias("total_pois"),
        F.count_distinct("city").alias("total_cities"),
        F.count_if(F.col("category") == "Food & Drink").alias("total_food"),
        F.sum("data_quality_score").alias("_score_sum"),
    )
    return agg.select(
        "total_pois", "total_cities", "total_food",
        half_up_ratio(F.col("_score_sum"), F.col("total_pois")).alias("avg_quality"),
        half_up_ratio(F.col("_score_sum"), F.col("total_pois"), 0).cast("long")
        .alias("avg_quality_shown"),
    )


LABEL_COLUMNS = ("category", "address_completeness", "hours_category", "is_late_night",
                 "city_tier", "geo_quadrant", "business_type", "ethnicity_reference")


def label_breakdowns(processed: DataFrame, columns=LABEL_COLUMNS) -> DataFrame:
    """Value counts of several label columns in one scan (unpivot, then count)."""
    def shown(c):
        v = F.col(c).cast("string")
        if c == "ethnicity_reference":
            v = F.coalesce(v, F.lit(NO_ETHNICITY_LABEL))
        return v

    stacked = processed.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), shown(c).alias("value")) for c in columns
    ])).alias("kv")).select("kv.column_name", "kv.value")
    return (stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))
            .orderBy("column_name", F.desc("cnt"), "value"))


def late_night_venues(final: DataFrame, n: int = 10) -> DataFrame:
    """Up to n late-night venues in id order."""
    cols = ["poi_id", "name", "city", "category", "opening_hours"]
    order = [F.asc_nulls_last(c) for c in cols]
    ranked = _ranked(final.where(F.col("is_late_night") == "Y").select(*cols), order, n)
    return ranked.select("rank", *cols)


def cuisine_venues(processed: DataFrame, label: str = "Asian", n: int = 10) -> DataFrame:
    """Up to n places of one cuisine region in id order."""
    cols = ["poi_id", "name", "city", "sub_category_1", "sub_category_2", "ethnicity_reference"]
    order = [F.asc_nulls_last(c) for c in cols]
    ranked = _ranked(processed.where(F.col("ethnicity_reference") == F.lit(label))
                     .select(*cols), order, n)
    return ranked.select("rank", *cols)


# The five example listings of the city table function:
# (city, category, extra filter column and value, sort columns, row limit).
CITY_LISTINGS = (
    ("Minneapolis", "ALL", None, ("category", "name"), 20),
    ("Saint Paul", "Food & Drink", None, ("-data_quality_score",), 20),
    ("Bloomington", "Shopping", None, ("name",), 20),
    ("Minneapolis", "Food & Drink", ("is_late_night", "Y"), ("name",), None),
    ("Saint Paul", "Food & Drink", ("ethnicity_reference", "Asian"), ("name",), None),
)


def city_listing(processed: DataFrame, listings=CITY_LISTINGS) -> DataFrame:
    """Run several ordered, cut listings of the city table function and stack them."""
    from .curate import city_pois

    parts = []
    for i, (city, category, extra, sort_cols, limit) in enumerate(listings, start=1):
        rows = city_pois(processed, city, category)
        if extra is not None:
            rows = rows.where(F.col(extra[0]) == F.lit(extra[1]))
        order = [F.desc_nulls_last(c[1:]) if c.startswith("-") else F.asc_nulls_last(c)
                 for c in sort_cols]
        order += [F.asc_nulls_last(c) for c in
                  ("poi_id", "full_address", "name", "category", "data_quality_score")]
        ranked = _ranked(rows, order, limit)
        parts.append(ranked.select(F.lit(i).alias("listing"), "rank", "poi_id", "name",
                                   "category", "data_quality_score"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
