"""Profiling any table: column profiles, numeric summaries, frequent values.

Each profile unpivots the table into (column_name, value) pairs and groups
them. Spark pre-aggregates (column, value) pairs inside every task before
the shuffle, so a column dominated by one value moves one row per task, and
the per-column top-k is a WindowGroupLimit that keeps k rows per task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from ..functions.text import half_up_ratio
from ..session import parquet_store

QUARTILES = (0.25, 0.5, 0.75)


def _stack(df: DataFrame, columns) -> DataFrame:
    """(column_name, value as text) for every cell of the given columns."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.col(f"`{c}`").cast("string").alias("value"))
                      for c in columns])
    return df.select(F.explode(pairs).alias("kv")).select("kv.column_name", "kv.value")


def _types(df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    return spark.createDataFrame([(f.name, f.dataType.simpleString(), i)
                                  for i, f in enumerate(df.schema.fields)],
                                 "column_name string, data_type string, ordinal int")


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: type, NULL count and percentage, exact distinct non-NULL count.

    Values are compared by their text form, which is exact for strings and
    one-to-one for numbers.
    """
    counts = (_stack(df, df.columns).groupBy("column_name", "value")
              .agg(F.count(F.lit(1)).alias("c"))
              .groupBy("column_name")
              .agg(F.sum(F.when(F.col("value").isNull(), F.col("c")).otherwise(0))
                   .alias("null_count"),
                   F.sum("c").alias("n"),
                   F.count("value").alias("distinct_count")))
    out = _types(df).join(counts, "column_name", "left")
    return out.select(
        "column_name", "data_type", F.coalesce("null_count", F.lit(0)).cast("long")
        .alias("null_count"),
        half_up_ratio(F.coalesce("null_count", F.lit(0)) * 100, F.col("n")).alias("null_pct"),
        F.coalesce("distinct_count", F.lit(0)).cast("long").alias("distinct_count"),
        "ordinal").orderBy("ordinal").drop("ordinal")


def profile_columns_approx(df: DataFrame, rsd: float = 0.01,
                           exact_below: int = 100) -> DataFrame:
    """As profile_columns, with HyperLogLog distinct counts for very large tables.

    Columns whose estimate is small (below four times `exact_below`) are
    recounted exactly, so counts under `exact_below` are always exact; the
    recount touches only those low-cardinality columns.
    """
    stacked = _stack(df, df.columns)
    est = stacked.groupBy("column_name").agg(
        F.count_if(F.col("value").isNull()).alias("null_count"),
        F.count(F.lit(1)).alias("n"),
        F.approx_count_distinct("value", rsd).alias("approx"))
    small = [r["column_name"] for r in
             est.where(F.col("approx") < 4 * exact_below).select("column_name").collect()]
    exact = (stacked.where(F.col("column_name").isin(small) & F.col("value").isNotNull())
             .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("c"))
             .groupBy("column_name").agg(F.count(F.lit(1)).alias("exact")))
    out = _types(df).join(est, "column_name", "left").join(exact, "column_name", "left")
    return out.select(
        "column_name", "data_type", F.col("null_count").cast("long").alias("null_count"),
        half_up_ratio(F.col("null_count") * 100, F.col("n")).alias("null_pct"),
        F.coalesce(F.col("exact"), F.col("approx")).cast("long").alias("distinct_count"),
        "ordinal").orderBy("ordinal").drop("ordinal")


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def _numeric_stack(df: DataFrame, columns, prefix: str) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(prefix + c).alias("column_name"),
                               F.col(c).cast("double").alias("v")) for c in columns])
    return (df.select(F.explode(pairs).alias("kv")).select("kv.column_name", "kv.v")
            .where(F.col("v").isNotNull()))


def _moments(stacked: DataFrame) -> DataFrame:
    return stacked.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"), F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"), F.min("v").alias("min"), F.max("v").alias("max"))


def _exact_quartiles(stacked: DataFrame) -> DataFrame:
    """Exact linearly interpolated quartiles without gathering a column in one task.

    Equal values become one row with a count, so a frequent value costs one row per task. The distinct
    values are stored in order, range by range; the ranges' row counts tell which of them hold a
    quartile's two neighbouring ranks, and running sums of the counts are taken in those ranges only.
    """
    store = parquet_store(stacked.sparkSession, "value-counts")
    counts = stacked.groupBy("column_name", "v").agg(F.count("*").alias("n"))
    placed = store(counts.repartitionByRange("column_name", "v").withColumn("part", F.spark_partition_id()))
    column = Window.partitionBy("column_name")
    parts = (placed.groupBy("column_name", "part").agg(F.sum("n").alias("rows"))
             .withColumn("upto", F.sum("rows").over(column.orderBy("part")))
             .withColumn("last", F.sum("rows").over(column) - 1))
    quartiles = F.explode(F.array(*map(F.lit, QUARTILES)))
    # Ranks count from 0; a quartile lies at position q * (count - 1), on a rank or between two.
    wanted = (parts.select("*", quartiles.alias("q")).withColumn("at", F.col("q") * F.col("last"))
              .select("column_name", "part", "q", "at", (F.col("upto") - F.col("rows")).alias("before"), "upto")
              .where("floor(at) < upto and ceil(at) >= before"))
    starts = wanted.select("column_name", "part", "before").distinct()
    running = F.sum("n").over(Window.partitionBy("column_name", "part").orderBy("v"))
    ranked = placed.join(starts, ["column_name", "part"]).withColumn("end", F.col("before") + running)
    found = (ranked.drop("before").join(wanted, ["column_name", "part"])
             .where("floor(at) < end and ceil(at) >= end - n")
             .groupBy("column_name", "q", "at").agg(F.min("v").alias("v0"), F.max("v").alias("v1")))
    between = F.col("v0") + (F.col("at") - F.floor("at")) * (F.col("v1") - F.col("v0"))
    value = F.when(F.col("v0") == F.col("v1"), F.col("v0")).otherwise(between)
    return found.groupBy("column_name").agg(*(
        F.max(F.when(F.col("q") == q, value)).alias(f"p{100 * q:.0f}") for q in QUARTILES))


def describe_numeric(tables: dict[str, DataFrame], approx: bool = False,
                     accuracy: int = 100_000) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of every numeric column.

    `tables` maps a table name to its DataFrame; column_name is 'table.column'.
    Quartiles interpolate linearly at position q * (count - 1). approx=True
    reads them straight off a percentile sketch of the given accuracy.
    """
    stacked = None
    for name, df in tables.items():
        s = _numeric_stack(df, numeric_columns(df), f"{name}.")
        stacked = s if stacked is None else stacked.unionByName(s)
    moments = _moments(stacked)
    if approx:
        qs = stacked.groupBy("column_name").agg(
            F.percentile_approx("v", [0.25, 0.5, 0.75], accuracy).alias("_q"))
        qs = qs.select("column_name", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                       F.col("_q")[2].alias("p75"))
    else:
        qs = _exact_quartiles(stacked)
    out = moments.join(qs, "column_name", "left")
    return out.select("column_name", F.col("count").cast("long"), "mean", "std", "min", "p25",
                      "p50", "p75", "max").orderBy("column_name")


def top_values(df: DataFrame, n: int = 5, columns=None) -> DataFrame:
    """The n most frequent non-NULL values of each text column, with counts."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    counts = (_stack(df, columns).where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt")))
    w = Window.partitionBy("column_name").orderBy(F.desc("cnt"), F.asc("value"))
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= n)
            .select("column_name", "rank", "value", "cnt"))


def search_names(df: DataFrame, pattern: str) -> DataFrame:
    """Rows whose name matches the regular expression anywhere, ignoring case
    with Unicode case folding. NULL names never match."""
    return df.where(F.col("name").rlike("(?iu)" + pattern))


def cities_covered(df: DataFrame) -> DataFrame:
    """Rows and distinct exact city spellings (the empty string counts)."""
    return df.agg(F.count(F.lit(1)).alias("total_rows"),
                  F.count_distinct("city").alias("total_cities"))


def preview(table: DataFrame, n: int = 10, columns: list[str] | None = None,
            where: str | None = None) -> DataFrame:
    """The first n rows of a table in the order of all its columns, NULL last.

    where may use any column, shown or not; rows for which it is NULL are left out.
    """
    kept = table.where(where) if where else table
    order = [F.asc_nulls_last(c) for c in table.columns]
    first = kept.orderBy(*order).limit(n)
    return first.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                        *(columns or table.columns))


def category_path_preview(raw: DataFrame, n: int = 8) -> DataFrame:
    """n sample places with a third sub-category, with their joined slot path."""
    from ..schemas import SLOTS
    path = F.concat_ws(" | ", *[F.when(F.col(s) != "", F.col(s)) for s in SLOTS])
    rows = (raw.where(F.col("sub_category_3").isNotNull()
                      & (F.trim(F.col("sub_category_3")) != ""))
            .select("poi_id", "name", path.alias("path")))
    order = [F.asc_nulls_last("poi_id"), F.asc_nulls_last("name"), F.asc_nulls_last("path")]
    top = rows.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "poi_id", "name", "path")


def stage_shapes(first: tuple[str, DataFrame], steps: list[tuple[str, Callable[[DataFrame], DataFrame]]]) -> DataFrame:
    """Rows and columns of a table and of every stage made from it, one row each.

    first names the table, and each step names a stage and makes it from the stage before. All rows go
    through all stages once and are counted on their way. Steps must not shuffle: rows counted before a
    shuffle could be counted again when an executor is lost.
    """
    name, stage = first
    shapes = []
    for next_name, step in [*steps, (None, None)]:
        counted = Observation()
        shapes.append((name, counted, len(stage.columns)))
        stage = stage.observe(counted, F.count(F.lit(1)).alias("total_rows"))
        if step:
            name, stage = next_name, step(stage)
    stage.write.format("noop").mode("overwrite").save()
    return stage.sparkSession.createDataFrame(
        [(name, counted.get.get("total_rows", 0), width) for name, counted, width in shapes],
        "stage string, total_rows long, total_columns int")


def null_label(c: Column, label: str) -> Column:
    return F.coalesce(c, F.lit(label))
