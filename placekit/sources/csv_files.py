"""CSV sources and sinks: themed extract files, stage files and exports.

Writes never trim values and quote with doubled quotes; an empty field stands
for a missing value. Reads keep text exactly as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..schemas import EXTRACT_COLUMNS, EXTRACT_HEADER, EXTRACT_SCHEMA

# Options that make a CSV round trip exact: no trimming, RFC-4180 quoting,
# empty field for NULL and for the empty string.
WRITE_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8", "lineSep": "\n",
}
READ_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "nullValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8", "mode": "PERMISSIVE",
}


# Most per-split rows (file, offset, first id, rows before) that are broadcast.
MAX_BROADCAST_SPLITS = 1_000_000


def _existing(spark: SparkSession, paths) -> list[tuple[int, str]]:
    """(position, path) of the listed paths that exist, via the cluster's file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    found = []
    for i, p in enumerate(paths):
        hp = jvm.org.apache.hadoop.fs.Path(p)
        if hp.getFileSystem(conf).exists(hp):
            found.append((i, p))
    return found


def _file_ranks(spark: SparkSession, found: list[tuple[int, str]]) -> dict[str, int]:
    """The position of each file's path, by the name that input_file_name() gives the file."""
    ranks: dict[str, int] = {}
    for i, path in found:
        for name in spark.read.schema(EXTRACT_SCHEMA).csv(path).inputFiles():
            ranks.setdefault(name, i)
    return ranks


def _plain_path(spark: SparkSession, name: str) -> str:
    """A file name as a path to read: input_file_name() encodes spaces and other characters."""
    jvm = spark.sparkContext._jvm
    return jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(name)).toString()


def with_line_numbers(df: DataFrame) -> DataFrame:
    """Adds line_no (1-based position among a file's data lines) to a file scan.

    Works on splittable files: rows of one split are read in order, so a
    row's line number is its offset inside its split plus the rows of the
    file's earlier splits. Only one row per split reaches the small
    per-split table that carries those offsets.
    """
    scan = df.select("*", F.input_file_name().alias("_file"),
                     F.input_file_block_start().alias("_start"),
                     F.monotonically_increasing_id().alias("_mid"))
    splits = scan.groupBy("_file", "_start").agg(F.min("_mid").alias("_first"),
                                                 F.count(F.lit(1)).alias("_n"))
    w = (Window.partitionBy("_file").orderBy("_start")
         .rowsBetween(Window.unboundedPreceding, -1))
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    splits = splits.select("_file", "_start", "_first", "_before")
    # One row per split (about one per 128 MB read): broadcast while that stays small.
    if splits.count() <= MAX_BROADCAST_SPLITS:
        splits = F.broadcast(splits)
    out = scan.join(splits, ["_file", "_start"])
    out = out.withColumn("line_no", (F.col("_mid") - F.col("_first") + F.col("_before") + 1)
                         .cast("long"))
    return out.drop("_start", "_mid", "_first", "_before")


def read_extracts(spark: SparkSession, paths, multiline: bool = False) -> DataFrame:
    """Headed themed extract files as 24 text columns, tagged with their order.

    Missing paths are skipped. A path may name a file or a folder of files; a
    file that several paths lead to is read once, for the first of them.
    source_rank is the path's position in `paths` (from 0); line_no its position among that file's data lines (from 1).
    An empty field reads as NULL. multiline=True admits quoted line breaks at
    the cost of reading each file in one task.
    """
    ranks = _file_ranks(spark, _existing(spark, paths))
    if not ranks:
        return spark.createDataFrame([], "source_rank int, line_no long, " + ", ".join(
            f"{c} string" for c in EXTRACT_COLUMNS))
    opts = dict(READ_OPTIONS, multiLine=str(multiline).lower())
    df = spark.read.options(**opts).schema(EXTRACT_SCHEMA).csv([_plain_path(spark, f) for f in ranks])
    names = spark.createDataFrame(list(ranks.items()), "_file string, source_rank int")
    tagged = with_line_numbers(df).join(F.broadcast(names), "_file")
    return tagged.select("source_rank", "line_no", *EXTRACT_COLUMNS)


def write_extracts(extracts: DataFrame, path: str) -> DataFrame:
    """Writes one headed CSV dataset per theme under path/theme=<name>/.

    The header uses the extract names (@id, addr:city, ...); text is written
    unchanged. Returns rows written per theme, counted from what was written.
    """
    spark = extracts.sparkSession
    out = extracts.select("theme", F.col("osm_id").cast("string"), F.col("osm_lat").cast("string"),
                          F.col("osm_lon").cast("string"), *EXTRACT_COLUMNS[3:])
    renamed = out.toDF("theme", *EXTRACT_HEADER)
    renamed.write.mode("errorifexists").options(**WRITE_OPTIONS).partitionBy("theme").csv(path)
    back = spark.read.options(**READ_OPTIONS).csv(path)
    return back.groupBy("theme").agg(F.count(F.lit(1)).alias("rows_written"))


def read_extract_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Reads a dataset written by write_extracts back as extract rows per theme."""
    schema = "`" + "` string, `".join(EXTRACT_HEADER) + "` string, theme string"
    df = spark.read.options(**READ_OPTIONS).schema(schema).csv(path)
    return df.toDF(*EXTRACT_COLUMNS, "theme")


def export_csv(df: DataFrame, path: str, columns=None, upper_header: bool = False) -> None:
    """Writes headed CSV in the given column order, leaving other columns out."""
    cols = list(columns) if columns is not None else df.columns
    out = df.select(*[F.col(c).cast("string") for c in cols])
    if upper_header:
        out = out.toDF(*[c.upper() for c in cols])
    out.write.mode("errorifexists").options(**WRITE_OPTIONS).csv(path)


def read_text_csv(spark: SparkSession, path: str, columns) -> DataFrame:
    """Reads headed CSV with every listed column as text, exactly as written."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return spark.read.options(**READ_OPTIONS, multiLine="true").schema(schema).csv(path)


def read_inferred(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Reads headed CSV with column types inferred from the values, for profiling.

    multiline=True admits quoted line breaks at the cost of reading each file in one task.
    """
    return spark.read.options(**READ_OPTIONS, inferSchema="true", multiLine=str(multiline).lower()).csv(path)
