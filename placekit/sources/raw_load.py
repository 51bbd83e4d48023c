"""Loading staged raw CSV deliveries into the typed raw table.

The staged files arrive as lines (file_name, line_no, line). Each record is
split into fields with one regular expression (quoted fields may hold commas
and doubled quotes), checked, and either loaded or quarantined with a reason.
A load writes its rows under a fresh load id and records the files it took
in a manifest only after the rows are safely written, so a rerun or a
restart after a crash never loads a file twice and never sees a half-written
load.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import RAW_COLUMNS, RAW_MAX_LENGTH, RAW_NUMERIC

# One CSV field: either "..." with "" for a quote, or text without commas.
# Each match starts at the start of the line or right after a separating comma.
# The possessive quantifiers never go back, so a field of any length needs no stack.
FIELD_PATTERN = r'(?<=^|,)("[^"]*+(?:""[^"]*+)*+"|[^,]*)'
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_records(lines: DataFrame) -> DataFrame:
    """Splits every data line (header lines excluded) into fields and checks it.

    Repeated deliveries of a line (same file_name and line_no) count once.
    Adds the 23 raw columns (NULL when the record is bad) and `reason`:
    NULL for a good record, else field_count, bad_number or too_long.
    """
    data = lines.dropDuplicates(["file_name", "line_no"]).where(F.col("line_no") > 1)
    fields = F.when(F.col("line") == "", F.array(F.lit(""))) \
        .otherwise(F.regexp_extract_all("line", F.lit(FIELD_PATTERN), 1))
    values = F.transform(fields, lambda f: F.when(
        f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
        F.regexp_replace(F.substring(f, 2, 1 << 30), '"$', "")).otherwise(f))
    values = F.transform(
        F.arrays_zip(fields.alias("raw"), values.alias("v")),
        lambda z: F.when(z["raw"].startswith('"') & (F.length(z["raw"]) >= 2),
                         F.regexp_replace(z["v"], '""', '"')).otherwise(z["v"]))
    values = F.transform(values, lambda v: F.when(v != "", v))
    rec = data.select("file_name", "line_no", "line", values.alias("_v"))
    n = F.size("_v")
    cols = {c: F.get(F.col("_v"), i) for i, c in enumerate(RAW_COLUMNS)}
    bad_number = None
    for c in RAW_NUMERIC:
        b = cols[c].isNotNull() & ~cols[c].rlike(DECIMAL_PATTERN)
        bad_number = b if bad_number is None else (bad_number | b)
    too_long = None
    for c, limit in RAW_MAX_LENGTH.items():
        t = F.coalesce(F.length(cols[c]) > limit, F.lit(False))
        too_long = t if too_long is None else (too_long | t)
    reason = (F.when(n != len(RAW_COLUMNS), F.lit("field_count"))
              .when(bad_number, F.lit("bad_number"))
              .when(too_long, F.lit("too_long")))
    typed = [(cols[c].try_cast("double") if c in RAW_NUMERIC else cols[c]).alias(c)
             for c in RAW_COLUMNS]
    return rec.select("file_name", "line_no", "line", reason.alias("reason"), *typed)


def good_records(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select("file_name", "line_no", *RAW_COLUMNS)


def rejected_records(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line",
                                                           "reason")


def load_raw_files(spark: SparkSession, lines: DataFrame, target: str) -> DataFrame:
    """Appends the records of files not loaded before; quarantines the bad ones.

    `target` is a folder holding records/ and manifest/. One run parses the
    new files once and writes every record, good or bad (with its reason),
    under records/load_id=<fresh id>; the manifest gets (file_name,
    load_id) only after that write succeeded. Readers see only committed
    loads, so a crash before the manifest write leaves no trace, and the
    next run loads those files again under a new id. Returns the raw rows
    of every committed load.
    """
    manifest_path = f"{target}/manifest"
    loaded = _read_or_empty(spark, manifest_path, "file_name string, load_id string")
    fresh = lines.join(loaded.select("file_name").distinct(), "file_name", "left_anti")
    load_id = uuid.uuid4().hex
    files = fresh.select("file_name").distinct()
    if files.limit(1).count():
        (parse_records(fresh).withColumn("load_id", F.lit(load_id))
         .write.mode("append").partitionBy("load_id").parquet(f"{target}/records"))
        files.withColumn("load_id", F.lit(load_id)).write.mode("append").parquet(manifest_path)
    return committed(spark, target, "rows")


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    jvm = spark.sparkContext._jvm
    hp = jvm.org.apache.hadoop.fs.Path(path)
    if hp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hp):
        return spark.read.parquet(path)
    return spark.createDataFrame([], schema)


def committed(spark: SparkSession, target: str, part: str = "rows") -> DataFrame:
    """Good rows (part='rows') or rejects (part='rejects') of every committed load."""
    manifest = _read_or_empty(spark, f"{target}/manifest", "file_name string, load_id string")
    ids = manifest.select("load_id").distinct()
    records = spark.read.parquet(f"{target}/records")
    records = records.join(F.broadcast(ids), "load_id", "left_semi")
    return good_records(records) if part == "rows" else rejected_records(records)
