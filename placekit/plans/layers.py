"""Publishing the raw, curated and aggregate layers as catalog tables.

Each layer lives in its own database with an explicit location, so the
tables are plain Parquet folders any engine can read. Overwriting a table
drops its properties, so every write is followed by tagging it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.rules import THEMES
from ..operators import curate, prepare, reports
from ..schemas import RAW_COLUMNS, RAW_MAX_LENGTH, RAW_NUMERIC
from ..session import parquet_store

TAG_KEY = "project"
DEFAULT_TAG = "poi-analytics"


def create_schemas(spark: SparkSession, root: str, databases) -> None:
    for db in databases:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{root}/{db}.db'")


def tag(spark: SparkSession, qualified: str, value: str = DEFAULT_TAG,
        view: bool = False) -> None:
    kind = "VIEW" if view else "TABLE"
    spark.sql(f"ALTER {kind} {qualified} SET TBLPROPERTIES ('{TAG_KEY}' = '{value}')")


def replace_table(df: DataFrame, qualified: str, value: str = DEFAULT_TAG) -> None:
    """Writes (or rewrites) one table and tags it."""
    df.write.mode("overwrite").format("parquet").saveAsTable(qualified)
    tag(df.sparkSession, qualified, value)


def _shape(spark: SparkSession, db: str, table: str):
    t = spark.table(f"`{db}`.`{table}`")
    return (db, table, t.count(), len(t.columns))


AGGREGATES = ("postcode_categories", "food_diversity", "city_quality", "city_category_pivot",
              "city_summary")


def aggregate_tables(processed: DataFrame) -> dict[str, DataFrame]:
    pivot = reports.city_category_pivot(processed)
    return {
        "postcode_categories": reports.postcode_categories(processed),
        "food_diversity": reports.food_diversity(processed),
        "city_quality": reports.city_quality(processed),
        "city_category_pivot": pivot,
        "city_summary": reports.city_summary(pivot),
    }


def build_aggregation_layer(processed: DataFrame, database: str,
                            value: str = DEFAULT_TAG) -> DataFrame:
    """Rewrites the five aggregate tables from PROCESSED and tags each.

    The city summary is written from the stored pivot, so the two always
    agree. Returns (table_name, total_rows) per written table.
    """
    spark = processed.sparkSession
    tables = aggregate_tables(processed)
    rows = []
    for name in AGGREGATES:
        df = tables[name]
        if name == "city_summary":
            df = reports.city_summary(spark.table(f"`{database}`.`city_category_pivot`"))
        replace_table(df, f"`{database}`.`{name}`", value)
        rows.append((name, spark.table(f"`{database}`.`{name}`").count()))
    return spark.createDataFrame(rows, "table_name string, total_rows long")


CURATED = (("base", curate.curate_base), ("address", curate.curate_address),
           ("enriched", curate.curate_enriched), ("hours", curate.curate_hours),
           ("final", curate.curate_final), ("names", curate.curate_names),
           ("processed", curate.curate_processed))


def store_curated(raw: DataFrame, database: str, name: str, value: str = DEFAULT_TAG) -> DataFrame:
    """Writes one curated table straight from the raw rows, tags it and returns it as stored.

    The steps up to it are one projection over raw, so no table before it has to exist.
    """
    rows = raw
    for step_name, step in CURATED:
        rows = step(rows)
        if step_name == name:
            replace_table(rows, f"`{database}`.`{name}`", value)
            return raw.sparkSession.table(f"`{database}`.`{name}`")
    raise ValueError(f"no curated table is called {name!r}")


def publish_view(spark: SparkSession, database: str, value: str = DEFAULT_TAG) -> DataFrame:
    """Makes the curated view over the stored FINAL table, tags it and returns its rows."""
    shown = curate.curated_view(spark.table(f"`{database}`.`final`")).columns
    spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`curated_view` AS SELECT "
              + ", ".join(f"`{c}`" for c in shown) + f" FROM `{database}`.`final`")
    tag(spark, f"`{database}`.`curated_view`", value, view=True)
    return spark.table(f"`{database}`.`curated_view`")


def store_aggregate(processed: DataFrame, database: str, name: str, value: str = DEFAULT_TAG) -> DataFrame:
    """Writes one aggregate table, tags it and returns it as stored.

    The city summary is made from the stored pivot, which is written with it, so the two always agree.
    """
    rows = aggregate_tables(processed)[name]
    if name == "city_summary":
        rows = reports.city_summary(store_aggregate(processed, database, "city_category_pivot", value))
    replace_table(rows, f"`{database}`.`{name}`", value)
    return processed.sparkSession.table(f"`{database}`.`{name}`")


def publish_layers(raw: DataFrame, root: str, raw_db: str = "raw_poi",
                   curated_db: str = "cur_poi", aggregate_db: str = "agg_poi",
                   value: str = DEFAULT_TAG) -> DataFrame:
    """Full rebuild of all three layers from the raw rows.

    RAW is written as given; each curated table is computed from the stored
    table before it, as the layers are defined; the curated view is a view
    over FINAL; the aggregates come from the stored PROCESSED table. Every
    table and the view carry the project tag. Returns schema, table, row
    count and column count of everything written. Rerunning replaces each
    table with the same rows.
    """
    spark = raw.sparkSession
    create_schemas(spark, root, (raw_db, curated_db, aggregate_db))
    out = []
    replace_table(raw, f"`{raw_db}`.`raw`", value)
    out.append(_shape(spark, raw_db, "raw"))
    prev = spark.table(f"`{raw_db}`.`raw`")
    for name, step in CURATED:
        replace_table(step(prev), f"`{curated_db}`.`{name}`", value)
        prev = spark.table(f"`{curated_db}`.`{name}`")
        out.append(_shape(spark, curated_db, name))
    publish_view(spark, curated_db, value)
    out.append(_shape(spark, curated_db, "curated_view"))
    build_aggregation_layer(spark.table(f"`{curated_db}`.`processed`"), aggregate_db, value)
    out += [_shape(spark, aggregate_db, t) for t in AGGREGATES]
    return spark.createDataFrame(
        out, "schema_name string, table_name string, total_rows long, total_columns int")


def build_places_from_map(elements: DataFrame, vertices: DataFrame, root: str, raw_db: str = "raw_poi",
                          curated_db: str = "cur_poi", aggregate_db: str = "agg_poi", value: str = DEFAULT_TAG) -> DataFrame:
    """The whole way from map elements and their outlines to stored raw, curated and aggregate tables.

    Of elements with one number, the one with the first theme counts, and in it a node before a way before a
    relation. Elements without a usable name are dropped, records with a value that is too long for the raw table are kept
    apart with a reason, and the others go through publish_layers. Returns the stored processed places. Under
    root, rejected/ holds the records kept apart, and audit/ how many elements were extracted, unnamed,
    rejected and loaded. A rerun replaces all of them with the same rows.
    """
    spark = elements.sparkSession
    themes, kinds = [t[0] for t in THEMES], ["node", "way", "relation"]
    extracts = prepare.extract_themes(elements, vertices)
    extracts = extracts.withColumns({c: F.col(c).cast("string") for c in ("osm_id", "osm_lat", "osm_lon")}).withColumns({
        "source_rank": F.array_position(F.array(*map(F.lit, themes)), F.col("theme")),
        "line_no": F.array_position(F.array(*map(F.lit, kinds)), F.col("osm_type"))})
    merged = parquet_store(spark, "map-extracts")(prepare.merge_extracts(extracts))
    raw = prepare.expand_cuisines(prepare.classify_rows(prepare.drop_unnamed(merged))).select(*RAW_COLUMNS)
    too_long = F.greatest(F.lit(False), *(F.coalesce(F.length(c) > n, F.lit(False)) for c, n in RAW_MAX_LENGTH.items()))
    raw = raw.withColumns({c: F.col(c).cast("double") for c in RAW_NUMERIC}).withColumn(
        "reason", F.when(too_long, F.lit("too_long")))
    raw.where("reason is not null").write.mode("overwrite").parquet(f"{root}/rejected")
    publish_layers(raw.where("reason is null").drop("reason"), root, raw_db, curated_db, aggregate_db, value)
    processed = spark.table(f"`{curated_db}`.`processed`")
    cleaned = prepare.cleaning_audit(merged).select(F.col("rows_in").alias("extracted"), F.col("dropped_no_name").alias("unnamed"))
    cleaned.withColumns({"rejected": F.lit(spark.read.parquet(f"{root}/rejected").count()),
                         "loaded": F.lit(processed.count())}).write.mode("overwrite").parquet(f"{root}/audit")
    return processed


def refresh_processed(spark: SparkSession, curated_db: str = "cur_poi",
                      value: str = DEFAULT_TAG) -> DataFrame:
    """The weekly refresh: NAMES and PROCESSED rebuilt from the stored FINAL.

    Only these two tables change; rows added upstream after FINAL was built
    do not reach them. Each step reads a stored table and overwrites the next
    one, so a second run, or a rerun after a stop part-way, leaves the same
    tables and tags.
    """
    final = spark.table(f"`{curated_db}`.`final`")
    replace_table(curate.curate_names(final), f"`{curated_db}`.`names`", value)
    names = spark.table(f"`{curated_db}`.`names`")
    replace_table(curate.curate_processed(names), f"`{curated_db}`.`processed`", value)
    return spark.table(f"`{curated_db}`.`processed`")


def table_tags(spark: SparkSession, qualified: str) -> str | None:
    props = {r["key"]: r["value"] for r in
             spark.sql(f"SHOW TBLPROPERTIES {qualified}").collect()}
    return props.get(TAG_KEY)


