"""Session settings and the shared working folder jobs write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution re-plans joins and
# coalesces small shuffles at runtime and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "placekit", extra: dict | None = None,
                  driver_memory: str = "16g") -> SparkSession:
    """A session with the recommended settings (the web UI stays off).

    driver_memory only takes effect when this call starts the JVM, as in
    local mode, where the driver also runs every task.
    """
    b = (SparkSession.builder.master(master).appName(app_name)
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .config("spark.driver.memory", driver_memory)
         .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    Jobs cut lineage and stage intermediate tables there. Only a local session
    with no setting gets a fresh temporary folder of its own; a cluster must
    name a shared folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="placekit-")
    if sc._jsc.sc().getCheckpointDir().isEmpty():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one job run."""
    return f"{checkpoint_root(spark)}/placekit/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df, path: str):
    """Stores a DataFrame as Parquet at `path` (a shared folder) and reads it back.

    Cuts the lineage: later steps read the stored rows instead of
    recomputing them, and a lost executor costs a re-read, not a recompute.
    """
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def parquet_store(spark: SparkSession, name: str):
    """A function that stores DataFrames under one fresh shared folder, one
    sub-folder per call, and returns each read back."""
    root = work_folder(spark, name)
    count = [0]

    def store(df):
        count[0] += 1
        return materialize(df, f"{root}/{count[0]}")
    return store
