"""Radius search around one point and the spatial range join.

The range join is an equi-join on grid cells followed by the exact haversine
filter: each place falls in one cell, each request is expanded to the cells its
circle can touch, and only pairs that share a cell are measured. Busy cells
are split into buckets on both sides so that no single task
receives a hot cell; the per-cell statistics that drive the split are one
row per non-empty cell and are broadcast only after their size is checked.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import KM_PER_DEGREE, haversine_km, lat_half_span_deg, lon_half_span_deg
from ..functions.rules import TWIN_CITIES
from ..schemas import SERVING_COLUMNS

# Grid cell sizes in degrees; each divides 360 so the longitude grid wraps cleanly.
CELL_SIZES = (0.01, 0.02, 0.025, 0.05, 0.1, 0.125, 0.2, 0.25, 0.5, 1.0, 2.0, 2.5, 5.0, 10.0)

# Largest cell-statistics table (one row per non-empty cell) that is broadcast.
MAX_BROADCAST_CELLS = 2_000_000

# Places (and requests) per bucket of a cell: a task measures at most
# BUCKET_SIDE squared pairs.
BUCKET_SIDE = 500

# Search radius per endpoint, in km.
ENDPOINT_RADIUS_KM = {"/api/recommend": 100.0, "/api/nearby": 30.0}

# Columns by which the range join partitions its pairs.
BUCKET_KEY = ("cell_y", "cell_x", "p_bucket", "r_bucket")

# Place columns the ranking reads.
RANK_COLUMNS = ("poi_id", "name", "data_quality_score")


def rank_order() -> tuple[Column, ...]:
    """Nearest first, better documented first among equal rounded distances, then by id and name."""
    return (F.asc("distance_km"), F.desc("data_quality_score"), F.asc_nulls_last("poi_id"),
            F.asc_nulls_last("name"))


def serving_pois(processed: DataFrame, category: str = "ALL") -> DataFrame:
    """Rows the search service may return: both coordinates present, 21 columns.

    The category is compared as a literal value, never pasted into query text.
    """
    rows = processed.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    if category != "ALL":
        rows = rows.where(F.col("category") == F.lit(category))
    return rows.select(*SERVING_COLUMNS)


def _usable(lat: Column, lon: Column, zero_is_missing: bool) -> Column:
    ok = lat.isNotNull() & lon.isNotNull()
    if zero_is_missing:
        ok = ok & (lat != 0) & (lon != 0)
    return ok


def add_distances(df: DataFrame, origin_lat: float, origin_lon: float,
                  lat_col: str = "latitude", lon_col: str = "longitude") -> DataFrame:
    """Adds unrounded great-circle distance_km from one origin to every row."""
    return df.withColumn("distance_km", haversine_km(
        F.lit(float(origin_lat)), F.lit(float(origin_lon)), F.col(lat_col), F.col(lon_col)))


def poi_distances(serving: DataFrame, lat: float = TWIN_CITIES.default_lat,
                  lon: float = TWIN_CITIES.default_lon) -> DataFrame:
    """Distance from one origin to every serving place, one row per place row."""
    return add_distances(serving, lat, lon).select("poi_id", "latitude", "longitude",
                                                  "distance_km")


def _box_filter(lat: float, lon: float, radius_km: float) -> Column:
    """A conservative bounding box of the search circle, for scan pushdown.

    Great-circle distance is at least the latitude difference times the earth
    radius, so the latitude band is exact; the longitude band is dropped where
    the circle reaches a pole or wraps around the antimeridian.
    """
    eps = 1e-9
    dlat = math.degrees(radius_km / 6371.0) + eps
    cond = F.col("latitude").between(lat - dlat, lat + dlat)
    d = radius_km / 6371.0
    if abs(lat) + math.degrees(d) < 90:
        ratio = math.sin(d) / math.cos(math.radians(lat))
        if ratio < 1:
            dlon = math.degrees(math.asin(ratio)) + eps
            if lon - dlon > -180 and lon + dlon < 180:
                cond = cond & F.col("longitude").between(lon - dlon, lon + dlon)
    return cond


def nearby_pois(serving: DataFrame, lat: float = TWIN_CITIES.default_lat,
                lon: float = TWIN_CITIES.default_lon, radius_km: float = 100.0,
                limit: int = 1000, zero_is_missing: bool = True) -> DataFrame:
    """The `limit` nearest places within `radius_km` of one point, ranked from 1.

    A bounding-box predicate on the raw coordinates reaches the Parquet scan;
    the exact test uses the unrounded distance, the order the rounded one.
    The sort is a top-k (TakeOrderedAndProject), never a full sort.
    """
    cand = serving.where(_box_filter(lat, lon, radius_km)
                         & _usable(F.col("latitude"), F.col("longitude"), zero_is_missing))
    d = haversine_km(F.lit(float(lat)), F.lit(float(lon)), F.col("latitude"), F.col("longitude"))
    cand = (cand.withColumn("_d", d).where(F.col("_d") <= F.lit(float(radius_km)))
            .withColumn("distance_km", F.round("_d", 2)).drop("_d"))
    # Rows tied on the ranking keys are ordered by their remaining columns, so
    # the cut and the numbering are deterministic.
    rest = [c for c in SERVING_COLUMNS if c not in ("poi_id", "name", "data_quality_score")]
    order = [*rank_order(), *[F.asc_nulls_last(c) for c in rest]]
    top = cand.orderBy(*order).limit(limit)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *SERVING_COLUMNS, "distance_km")


# ---------------------------------------------------------------------------
# Range join for whole tables of requests.

def choose_cell_deg(radius_km: float) -> float:
    """Largest grid cell no wider than the search circle's latitude radius."""
    target = radius_km / KM_PER_DEGREE
    fitting = [c for c in CELL_SIZES if c <= target]
    return fitting[-1] if fitting else CELL_SIZES[0]


def _cell_y(lat: Column, cell: float) -> Column:
    return F.floor(lat / F.lit(cell)).cast("long")


def _cell_x(lon: Column, cell: float) -> Column:
    ncols = int(round(360.0 / cell))
    return F.pmod(F.floor((lon + F.lit(180.0)) / F.lit(cell)).cast("long"), F.lit(ncols))


def request_cells(requests: DataFrame, cell: float) -> DataFrame:
    """Each request expanded to the grid cells its circle can touch.

    Needs columns lat, lon and radius_km. A circle that reaches a pole takes
    every longitude; longitudes wrap with pmod, so no cell appears twice. A
    latitude beyond a pole goes on down the other side, as in the distance formula.
    """
    ncols = int(round(360.0 / cell))
    r, beyond = F.col("radius_km"), F.abs("lat") > 90
    lat = F.when(beyond, F.degrees(F.asin(F.sin(F.radians("lat"))))).otherwise(F.col("lat"))
    lon = F.when(beyond & (F.cos(F.radians("lat")) < 0), F.col("lon") + 180).otherwise(F.col("lon"))
    dlat = lat_half_span_deg(r) + F.lit(1e-9)
    dlon = lon_half_span_deg(lat, r) + F.lit(1e-9)
    y0 = _cell_y(F.greatest(lat - dlat, F.lit(-90.0)), cell)
    y1 = _cell_y(F.least(lat + dlat, F.lit(90.0)), cell)
    all_x = dlon.isNull() | (dlon * 2 >= F.lit(360.0 - cell))
    x0 = F.floor((lon - dlon + F.lit(180.0)) / F.lit(cell)).cast("long")
    x1 = F.floor((lon + dlon + F.lit(180.0)) / F.lit(cell)).cast("long")
    xs = F.when(all_x, F.sequence(F.lit(0).cast("long"), F.lit(ncols - 1).cast("long"))) \
          .otherwise(F.transform(F.sequence(x0, x1), lambda x: F.pmod(x, F.lit(ncols))))
    return (requests
            .withColumn("cell_y", F.explode(F.sequence(y0, y1)))
            .withColumn("cell_x", F.explode(F.array_distinct(xs))))


def _broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def radius_join(requests: DataFrame, places: DataFrame, cell_deg: float | None = None,
                zero_is_missing: bool = True, bucket_side: int = BUCKET_SIDE,
                place_columns=None, partitions: int | None = None) -> DataFrame:
    """Pairs every request with every place within its radius.

    `requests` needs request_id, lat, lon, radius_km and category ('ALL' keeps
    every category). `places` needs latitude, longitude, category and the
    `place_columns` to carry (by default the three the ranking needs; every
    carried column widens each of the many pairs, so carry only what the
    next step reads). The exact test uses the unrounded distance;
    distance_km is rounded to two decimals. Repeated place rows give repeated
    pairs. Equal to measuring every pair, without ever forming them all.

    Work is split per grid cell: a cell with P places and R requests is cut
    into ceil(P / s) place buckets times ceil(R / s) request buckets (s =
    bucket_side), so no task measures more than s * s pairs however hot the
    cell, while each side is copied only to the other side's buckets (about
    2 / s of the pairs measured). Both sides are hash-partitioned on the
    bucket key into a fixed number of partitions, which adaptive execution
    leaves intact: their small input size says nothing about the pairs the
    join will produce.
    """
    spark = requests.sparkSession
    if cell_deg is None:
        min_r = requests.agg(F.min("radius_km")).first()[0]
        cell_deg = choose_cell_deg(float(min_r) if min_r else 30.0)
    cell = float(cell_deg)
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if place_columns is None:
        place_columns = RANK_COLUMNS

    cols = list(dict.fromkeys([*place_columns, "latitude", "longitude", "category"]))
    pl = (places.where(_usable(F.col("latitude"), F.col("longitude"), zero_is_missing))
          .select(*cols)
          .withColumn("cell_y", _cell_y(F.col("latitude"), cell))
          .withColumn("cell_x", _cell_x(F.col("longitude"), cell)))
    req = requests.select(
        "request_id", F.col("lat").cast("double").alias("lat"),
        F.col("lon").cast("double").alias("lon"),
        F.col("radius_km").cast("double").alias("radius_km"),
        F.col("category").alias("req_category"))
    rc = request_cells(req, cell)

    # One row per cell holding both places and requests, with its bucket grid.
    p_stats = pl.groupBy("cell_y", "cell_x").agg(F.count(F.lit(1)).alias("_p"))
    r_stats = rc.groupBy("cell_y", "cell_x").agg(F.count(F.lit(1)).alias("_r"))
    side = F.lit(float(bucket_side))
    stats = (p_stats.join(r_stats, ["cell_y", "cell_x"])
             .select("cell_y", "cell_x",
                     F.ceil(F.col("_p") / side).cast("int").alias("pb"),
                     F.ceil(F.col("_r") / side).cast("int").alias("rb")))
    stats = _broadcast_if_small(stats, MAX_BROADCAST_CELLS)

    key = list(BUCKET_KEY)
    place_side = (pl.join(stats, ["cell_y", "cell_x"])
                  .withColumn("p_bucket", F.pmod(F.xxhash64(*cols), F.col("pb")).cast("int"))
                  .withColumn("r_bucket", F.explode(F.sequence(F.lit(0), F.col("rb") - 1)))
                  .drop("pb", "rb").repartition(partitions, *key))
    request_side = (rc.join(stats, ["cell_y", "cell_x"])
                    .withColumn("r_bucket", F.pmod(F.xxhash64("request_id"), F.col("rb"))
                                .cast("int"))
                    .withColumn("p_bucket", F.explode(F.sequence(F.lit(0), F.col("pb") - 1)))
                    .drop("pb", "rb").repartition(partitions, *key))

    pairs = request_side.join(place_side, key)
    d = haversine_km(F.col("lat"), F.col("lon"), F.col("latitude"), F.col("longitude"))
    pairs = (pairs.where((F.col("req_category") == "ALL")
                         | (F.col("category") == F.col("req_category")))
             .withColumn("_d", d).where(F.col("_d") <= F.col("radius_km"))
             .withColumn("distance_km", F.round("_d", 2)))
    return pairs.select("request_id", *place_columns, "distance_km")


def rank_per_request(pairs: DataFrame, k: int = 1000) -> DataFrame:
    """Keeps each request's k best pairs in rank_order() and numbers them from 1.

    This ranks pairs that are there anyway; to search for a request's nearest places, use nearest_places.
    """
    w = Window.partitionBy("request_id").orderBy(*rank_order())
    return pairs.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


NEAREST_COLUMNS = ("request_id", "rank", "poi_id", "name", "data_quality_score", "distance_km")


def with_search_radius(requests: DataFrame, radius_km: float | None = None,
                       radii: dict | None = None) -> DataFrame:
    """Adds radius_km: one radius for all requests, or the radius of each endpoint."""
    if radius_km is not None:
        return requests.withColumn("radius_km", F.lit(float(radius_km)))
    radii = radii or ENDPOINT_RADIUS_KM
    expr = None
    for endpoint, r in radii.items():
        cond = F.col("endpoint") == F.lit(endpoint)
        expr = F.when(cond, F.lit(float(r))) if expr is None else expr.when(cond, F.lit(float(r)))
    return requests.withColumn("radius_km", expr)
