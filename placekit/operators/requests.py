"""Typing the request log and tracking each session's visit history.

Bodies are parsed once into Spark's VARIANT type, so every field keeps its
JSON type (a quoted "44.9" and a bare 44.9 stay distinguishable) and all the
checks below are JVM-side expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.rules import TWIN_CITIES, Region

RECOMMEND = "/api/recommend"
NEARBY = "/api/nearby"

DEFAULT_MESSAGE = "What should I do next?"

# Decimal number text accepted for a coordinate.
_DECIMAL = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

REQUEST_COLUMNS = ("request_id", "ts", "endpoint", "lat", "lon", "message", "history",
                   "session_id", "ethnicity", "category", "search_mode")


def _field(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$.{name}", "variant")


def _kind(x: Column) -> Column:
    """JSON type name of a variant value; NULL when the field is absent."""
    return F.schema_of_variant(x)


def _absent(x: Column) -> Column:
    """Field missing or JSON null."""
    return x.isNull() | F.is_variant_null(x)


def _coordinate(x: Column, default: float) -> tuple[Column, Column]:
    """(value, ok) of a coordinate: a finite JSON number, or text holding a finite decimal number."""
    kind = _kind(x)
    text = F.try_variant_get(x, "$", "string")
    numeric = (kind == "BIGINT") | (kind == "DOUBLE") | kind.startswith("DECIMAL") | \
        (kind == "INT") | (kind == "FLOAT") | (kind == "SMALLINT") | (kind == "TINYINT")
    from_text = (kind == "STRING") & text.rlike(_DECIMAL)
    value = (F.when(_absent(x), F.lit(default))
             .when(numeric, F.try_variant_get(x, "$", "double"))
             .when(from_text, F.trim(text).try_cast("double")))
    ok = _absent(x) | numeric | from_text
    return value, ok & value.isNotNull() & (F.abs(value) < float("inf"))


def _truthy(x: Column) -> Column:
    """Truth of a JSON value as the service reads it: booleans as sent, non-empty
    strings, non-zero numbers and non-empty containers are true."""
    kind = _kind(x)
    as_text = F.try_variant_get(x, "$", "string")
    as_num = F.try_variant_get(x, "$", "double")
    return (F.when(_absent(x), F.lit(False))
            .when(kind == "BOOLEAN", F.try_variant_get(x, "$", "boolean"))
            .when(kind == "STRING", as_text != "")
            .when(kind.startswith("OBJECT") | kind.startswith("ARRAY"),
                  F.coalesce(F.size(F.try_variant_get(x, "$", "array<variant>")), F.lit(1)) > 0)
            .otherwise(F.coalesce(as_num != 0, F.lit(False))))


def _text(x: Column, default: str) -> Column:
    return F.when(_absent(x), F.lit(default)).otherwise(F.try_variant_get(x, "$", "string"))


def _with_parsed_body(log: DataFrame) -> DataFrame:
    """Adds the body as VARIANT in _v; of a field that is sent twice, the last value counts.

    The setting for repeated fields is read while the column is analyzed, so it is put back at once.
    """
    conf, name = log.sparkSession.conf, "spark.sql.variant.allowDuplicateKeys"
    before = conf.get(name)
    conf.set(name, "true")
    try:
        return log.withColumn("_v", F.try_parse_json("body"))
    finally:
        conf.set(name, before)


def _strings(x: Column) -> Column:
    """The strings of a JSON list in order, without its other entries; empty if it is no list."""
    texts = F.filter(F.try_variant_get(x, "$", "array<variant>"), lambda e: F.schema_of_variant(e) == "STRING")
    return F.coalesce(F.transform(texts, lambda e: F.variant_get(e, "$", "string")), F.array().cast("array<string>"))


def _typed(log: DataFrame, region: Region, dedup: bool = True) -> DataFrame:
    v = F.col("_v")
    lat, lat_ok = _coordinate(_field(v, "lat"), region.default_lat)
    lon, lon_ok = _coordinate(_field(v, "lon"), region.default_lon)
    is_object = _kind(v).startswith("OBJECT")
    reason = (F.when(v.isNull(), F.lit("invalid_json"))
              .when(~F.coalesce(is_object, F.lit(False)), F.lit("not_an_object"))
              .when(~lat_ok, F.lit("bad_lat"))
              .when(~lon_ok, F.lit("bad_lon")))
    history = _field(v, "history")
    nearby = F.col("endpoint") == NEARBY
    if dedup:
        log = log.dropDuplicates(["request_id"])
    return (_with_parsed_body(log)
            .select(
                "request_id", F.col("received_at").cast("timestamp").alias("ts"), "endpoint",
                "body", reason.alias("reason"),
                lat.alias("lat"), lon.alias("lon"),
                _text(_field(v, "message"), DEFAULT_MESSAGE).alias("message"),
                _strings(history).alias("history"),
                _text(_field(v, "session_id"), "default").alias("session_id"),
                _text(_field(v, "ethnicity"), "Any").alias("ethnicity"),
                F.when(nearby, F.lit("ALL"))
                .otherwise(_text(_field(v, "category"), "ALL")).alias("category"),
                F.when(nearby, F.lit(False))
                .otherwise(_truthy(_field(v, "search_mode"))).alias("search_mode"),
            ))


def parse_requests(log: DataFrame, region: Region = TWIN_CITIES,
                   dedup: bool = True) -> DataFrame:
    """Typed requests with the service's defaults; one row per accepted request.

    Repeated deliveries (same request_id) count once. Missing or null fields
    take their defaults; a body that is not a JSON object, or a coordinate that
    is neither a finite number nor decimal text of one, rejects the request. dedup=False
    skips the deduplication for input that is already unique per request.
    """
    return _typed(log, region, dedup).where(F.col("reason").isNull()).select(*REQUEST_COLUMNS)


def rejected_requests(log: DataFrame, region: Region = TWIN_CITIES) -> DataFrame:
    """The quarantine: request_id, ts, endpoint, body and the rejection reason."""
    return (_typed(log, region).where(F.col("reason").isNotNull())
            .select("request_id", "ts", "endpoint", "body", "reason"))


def latest_histories(requests: DataFrame) -> DataFrame:
    """Each session's visit history from its latest recommendation request.

    The latest request is the one with the greatest (ts, request_id); its list
    replaces earlier ones even when empty. max_by is partially aggregated
    before the shuffle, so a session sending a quarter of all requests still
    ships one row per task.
    """
    rec = requests.where(F.col("endpoint") == RECOMMEND)
    latest = rec.groupBy("session_id").agg(F.max_by(
        F.struct("history", "request_id", "ts"), F.struct("ts", "request_id")).alias("_l"))
    return latest.select("session_id", "_l.history", "_l.request_id", "_l.ts")
