"""Each request's nearest places, searched within a radius that is sure to hold them.

Places are counted per grid cell, in grids of several cell sizes. Around a request's cell, the counts of
the nearest cells add up to k at some distance; no place farther away than that can be among the
k nearest. Requests with about the same position and radius then share one list of places, so every place near
them is sent to them once, and a task measures a group of requests to its list at once. The pairs themselves never move.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from ..functions.geo import EARTH_RADIUS_KM, KM_PER_DEGREE, distances_km, lat_half_span_deg, lon_half_span_deg
from ..session import parquet_store
from .numbering import number_rows

# Grids: the cells of level n are 360 / 2 ** n degrees wide and high.
COARSEST, FINEST, MIDDLE = 5, 24, 15
# Cells on each side of a request's own one whose places are counted.
REACH = 3
# Cells on each side of the blocks in which those counts are looked up.
BLOCK = 64
# Only every third level has cells whose requests share a list of places, as each level in use sends the places again.
LIST_LEVELS = 3
# Levels between those cells and the smaller cells that the list is made of.
FINER = 4
# Requests that read one copy of a list of places, and those whose answers are in memory at once.
SHARED_REQUESTS, ANSWERED_AT_ONCE = 5000, 100
# Requests and places that a task is meant to sort into groups; places near the edge of a list come on top.
ROWS_PER_TASK = 100_000
# Bits of a sort key that hold the place's number; those above hold the distance in units of 10 m.
NUMBER_BITS = 41

INDEX_COLUMNS = ("place_no", "latitude", "longitude", "category")


def index_places(places: DataFrame, columns=(), zero_is_missing: bool = True) -> DataFrame:
    """Stores the places that can be found, numbered in the order in which equally near ones rank.

    The better documented place comes first, then poi_id, name, latitude, longitude and category decide.
    Places without both coordinates or beyond a pole are left out, as are those with a zero one if zero_is_missing.
    """
    kept = places.where("latitude between -90 and 90 and longitude is not null")
    if zero_is_missing:
        kept = kept.where("latitude <> 0 and longitude <> 0")
    order = [F.desc_nulls_last("data_quality_score"), *(F.asc_nulls_last(c) for c in (
        "poi_id", "name", "latitude", "longitude", "category"))]
    carried = dict.fromkeys(["latitude", "longitude", "category", "data_quality_score", "poi_id", "name", *columns])
    store = parquet_store(places.sparkSession, "place-index")
    return store(number_rows(kept.select(*carried), order, "place_no", store))


def _on_globe(lat: Column, lon: Column) -> tuple[Column, Column]:
    """Coordinates with a latitude beyond a pole led down the other side, as the distance formula does."""
    beyond = F.abs(lat) > 90
    return (F.when(beyond, F.degrees(F.asin(F.sin(F.radians(lat))))).otherwise(lat),
            F.when(beyond & (F.cos(F.radians(lat)) < 0), lon + 180).otherwise(lon))


def _size(level: Column) -> Column:
    return F.lit(360.0) / F.pow(F.lit(2.0), level)


def _wrapped(x: Column, level: Column) -> Column:
    return F.pmod(x.cast("long"), F.pow(F.lit(2.0), level).cast("long"))


def _with_cells(rows: DataFrame, lat: str, lon: str, level: Column) -> DataFrame:
    """Adds level and the cell (y, x) of a position; an array of levels gives a row for each."""
    flat, around = _on_globe(F.col(lat), F.col(lon))
    return (rows.withColumn("level", level)
            .withColumn("y", F.floor((flat + 90) / _size(F.col("level"))))
            .withColumn("x", _wrapped(F.floor((around + 180) / _size(F.col("level"))), F.col("level"))))


def _levels(index: DataFrame, k: int, widest: float) -> list[int]:
    """Grid levels to count places in: from cells of a third of the radius that k places take up where most
    places are, to cells that reach over the widest search."""
    cells = _with_cells(index, "latitude", "longitude", F.lit(MIDDLE)).groupBy("y", "x").agg(F.count("*").alias("n"))
    crowd = cells.agg(F.sum(F.col("n") * F.col("n")) / F.sum("n")).first()[0] or 1
    fine = MIDDLE + round(math.log2(REACH * math.sqrt(math.pi * crowd / k)))
    coarse = int(math.log2(360 * REACH * KM_PER_DEGREE / max(widest, 1e-3)))
    fine = min(max(fine, COARSEST), FINEST)
    return list(range(min(max(coarse, COARSEST), fine), fine + 1))


def _reach_finder(k: int):
    """For every asked cell of a block, how far its nearest cells reach that hold k places together; null if too few are near."""
    steps = np.arange(-REACH, REACH + 1)
    dy, dx = (d.ravel() for d in np.meshgrid(steps, steps, indexing="ij"))

    def find(asked: pa.Table, counts: pa.Table) -> pa.Table:
        key = ["kind", "level", "y", "x"]
        if not len(asked) or not len(counts):
            return asked.select(key).append_column("far", pa.nulls(len(asked), pa.float64()))
        level = asked.column("level")[0].as_py()
        size, around = 360 / 2 ** level, 2 ** level
        top, left = (asked.column(c)[0].as_py() * BLOCK - REACH for c in ("block_y", "block_x"))
        grid = np.zeros((BLOCK + 2 * REACH, min(around, BLOCK + 2 * REACH)), np.int64)
        grid[counts.column("y").to_numpy() - top, (counts.column("x").to_numpy() - left) % around] = counts.column("n").to_numpy()
        y, x = (asked.column(c).to_numpy()[:, None] for c in ("y", "x"))
        # Cells are widest where they are nearest to the equator.
        high = (np.abs(dy) + 1) * size
        equator = np.maximum(0, np.abs((y + 0.5) * size - 90) - high)
        far = KM_PER_DEGREE * np.hypot(high, (np.abs(dx) + 1) * size * np.cos(np.radians(equator)))
        nearest = np.argsort(far, axis=1)
        seen = np.cumsum(np.take_along_axis(grid[y + dy - top, (x + dx - left) % around], nearest, 1), 1) >= k
        reached = np.take_along_axis(np.take_along_axis(far, nearest, 1), seen.argmax(1)[:, None], 1)[:, 0]
        return asked.select(key).append_column("far", pa.array(reached, mask=~seen[:, -1]))
    return find


def _sure_radii(requests: DataFrame, found: DataFrame, levels: list[int], k: int) -> DataFrame:
    """request_id and a radius in km that holds at least k places, for requests where the counts tell one.

    Cells are looked up a block at a time; only counts near the edge of a block go to its neighbours too.
    """
    key, block = ["kind", "level", "y", "x"], ["kind", "level", "block_y", "block_x"]
    every = F.explode(F.array(*map(F.lit, levels)))
    counts = _with_cells(found.select("kind", "latitude", "longitude"), "latitude", "longitude", every).groupBy(*key).agg(F.count("*").alias("n"))
    own = _with_cells(requests.select("request_id", "kind", "lat", "lon"), "lat", "lon", every)
    # Spark's size estimate leaves out that explode multiplies rows, so joins name their kind: it would broadcast them all.

    def blocks(c: str, wrap=lambda x: x) -> Column:
        return F.explode(F.array_distinct(F.array(*(F.floor(wrap(F.col(c) + d) / BLOCK) for d in (-REACH, REACH)))))

    sent = (counts.withColumn("block_y", blocks("y"))
            .withColumn("block_x", blocks("x", lambda x: _wrapped(x, F.col("level")))))
    asked = own.select(*key).distinct().withColumns({f"block_{c}": F.floor(F.col(c) / BLOCK) for c in "yx"})
    reach = asked.groupBy(*block).cogroup(sent.groupBy(*block)).applyInArrow(
        _reach_finder(k), "kind string, level int, y long, x long, far double")
    return own.hint("merge").join(reach.where("far is not null"), key).groupBy("request_id").agg(F.min("far").alias("sure_km"))


def _list_level(reach_km: Column) -> Column:
    """The level whose cells are 2 to 16 times as wide as a request's reach, so that the places around a cell are few beside those in it."""
    fitting = F.log2(180 * KM_PER_DEGREE / F.greatest(reach_km, F.lit(1e-3)))
    level = F.floor(fitting / LIST_LEVELS) * LIST_LEVELS
    return F.greatest(F.lit(COARSEST), F.least(F.lit(FINEST - FINER), level)).cast("int")


def _parts(placed: DataFrame, key: list[str]) -> DataFrame:
    """Every group of requests cut into the cells, FINER levels below its own, that hold a request, as own_y and own_x.

    copies tells how many copies of its list the whole group reads.
    """
    cell = _with_cells(placed.select("lat", "lon", "reach_km", F.struct(*key).alias("group")), "lat", "lon", F.col("group.level") + FINER)
    parts = cell.groupBy("group", "level", "y", "x").agg(F.max("reach_km").alias("reach_km"), F.count("*").alias("n"))
    copies = F.ceil(F.sum("n").over(Window.partitionBy("group")) / SHARED_REQUESTS).cast("int")
    return parts.select("group.*", F.col("level").alias("near_level"), F.col("y").alias("own_y"), F.col("x").alias("own_x"),
                        "reach_km", copies.alias("copies"))


def _cells_in_reach(parts: DataFrame) -> DataFrame:
    """Every part of a group with the cells that places in its reach can be in, as near_y and near_x."""
    near = F.col("near_level")
    size = _size(near)
    low, left = F.col("own_y") * size - 90, F.col("own_x") * size
    dlat = lat_half_span_deg(F.col("reach_km")) + 1e-9
    # A circle is widest in degrees where its centre is nearest to a pole.
    dlon = lon_half_span_deg(F.least(F.greatest(F.abs(low), F.abs(low + size)), F.lit(90.0)), F.col("reach_km")) + 1e-9

    def cells(start: Column, end: Column) -> Column:
        return F.sequence(F.floor(start / _size(near)), F.floor(end / _size(near)))

    columns = F.when(dlon.isNull() | (2 * dlon + 2 * size >= 360), F.sequence(F.lit(0).cast("long"), _wrapped(F.lit(-1), near))) \
        .otherwise(F.transform(cells(left - dlon, left + size + dlon), lambda x: _wrapped(x, near)))
    rows = cells(F.greatest(low - dlat + 90, F.lit(0.0)), F.least(low + size + dlat + 90, F.lit(180.0)))
    return parts.withColumn("near_y", F.explode(rows)).withColumn("near_x", F.explode(F.array_distinct(columns)))


def _longitude_span(lat: float, lon: float, reach_km: float) -> float:
    """How many degrees of longitude a circle reaches to each side; infinite if it holds a pole or crosses the antimeridian."""
    angle = reach_km / EARTH_RADIUS_KM
    if abs(lat) + math.degrees(angle) >= 90:
        return math.inf
    span = math.degrees(math.asin(min(1.0, math.sin(angle) / math.cos(math.radians(lat))))) + 1e-9
    return span if -180 < lon - span and lon + span < 180 else math.inf


def _ranker(k: int, request_columns: list[str], place_columns: list[str]):
    """Measures every request of a group to every place of its list and gives each request the k best."""
    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = {"request": [], "place": []}
        for batch in batches:
            for side, parts in sides.items():
                rows = batch.column(side)
                parts.append(pa.RecordBatch.from_struct_array(rows.filter(rows.is_valid())))
        requests, places = (pa.Table.from_batches(parts).combine_chunks() for parts in sides.values())
        numbers, place_lat, place_lon = (places.column(c).to_numpy() for c in ("place_no", "latitude", "longitude"))
        by_latitude, by_number = np.argsort(place_lat), np.argsort(numbers)
        in_order = numbers[by_number]
        numbers, place_lat, place_lon = (c[by_latitude] for c in (numbers, place_lat, place_lon))
        usual = bool(np.all(np.abs(place_lon) <= 180))
        for start in range(0, len(requests), ANSWERED_AT_ONCE):
            answered = requests.slice(start, ANSWERED_AT_ONCE)
            best = [np.zeros(0, np.int64)]
            for lat, lon, reach in zip(*(answered.column(c).to_numpy() for c in ("lat", "lon", "reach_km"))):
                # Two points are at least as far apart as their latitudes, unless one is led over a pole.
                band = math.degrees(reach / EARTH_RADIUS_KM) + 1e-9 if abs(lat) <= 90 else math.inf
                near = slice(*np.searchsorted(place_lat, (lat - band, lat + band)))
                span = _longitude_span(lat, lon, reach) if usual else math.inf
                if span < math.inf:
                    near = near.start + np.flatnonzero(np.abs(place_lon[near] - lon) <= span)
                km = distances_km(lat, lon, place_lat[near], place_lon[near])
                inside = km <= reach
                keys = np.floor(km[inside] * 100 + 0.5).astype(np.int64) << NUMBER_BITS | numbers[near][inside]
                if k < len(keys):
                    keys = np.partition(keys, k - 1)[:k]
                keys.sort()
                best.append(keys)
            ends, keys = np.cumsum([len(b) for b in best]), np.concatenate(best)
            ranks = np.concatenate([np.arange(1, len(b) + 1, dtype=np.int32) for b in best])
            rows = pa.array(by_number[np.searchsorted(in_order, keys & (2 ** NUMBER_BITS - 1))])
            shown = [places.column(c).combine_chunks().take(rows) for c in place_columns]
            found = pa.StructArray.from_arrays([pa.array(ranks), *shown, pa.array((keys >> NUMBER_BITS) / 100)],
                                               ["rank", *place_columns, "distance_km"])
            yield from answered.select(request_columns).append_column(
                "places", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found)).combine_chunks().to_batches()
    return rank


def nearest_lists(requests: DataFrame, index: DataFrame, k: int = 1000,
                  place_columns=("poi_id", "name", "data_quality_score"), request_columns=()) -> DataFrame:
    """Each request's k nearest places within its own radius, as one row per request.

    requests needs request_id (one row each), lat, lon, radius_km and category ('ALL' takes every place);
    index comes from index_places and holds the place_columns. Returns request_id, the request_columns and places, a
    list of rank (from 1), the place_columns and distance_km, empty if no place is in range. The radius is compared with
    the unrounded distance, the order uses distance_km, rounded to two decimals; index_places tells how equally
    near places are ordered. The result equals ranking every pair.

    A list leaves the task that made it as part of its request, so work on one request's places needs no shuffle.
    """
    spark = requests.sparkSession
    store = parquet_store(spark, "nearest-places")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    request_columns, place_columns = list(dict.fromkeys(["request_id", *request_columns])), list(place_columns)
    carried = [c for c in request_columns if c not in ("request_id", "lat", "lon", "radius_km")]
    asked = store(requests.select("request_id", *(F.col(c).cast("double").alias(c) for c in ("lat", "lon", "radius_km")),
                                  F.col("category").alias("kind"), *carried))
    widest = asked.agg(F.max("radius_km")).first()[0] or 1.0

    # Of the places at one point, only the k best ones can be needed.
    at_point = Window.partitionBy("kind", "latitude", "longitude").orderBy("place_no")
    columns = list(dict.fromkeys(["place_no", "latitude", "longitude", *place_columns]))
    # Kinds are compared by hash, as a broadcast table with a text key takes 64 MB of the driver however few its rows are.
    # Two kinds with one hash would only keep places that no request takes.
    kinds = store(asked.select(F.xxhash64("kind").alias("kind_hash")).distinct())
    found = store(index.select(*columns, F.explode(F.array_distinct(F.array(F.lit("ALL"), "category"))).alias("kind"))
                  .join(kinds, F.xxhash64("kind") == F.col("kind_hash"), "left_semi")
                  .withColumn("n", F.row_number().over(at_point)).where(f"n <= {k}").drop("n"))
    sure = _sure_radii(asked, found, _levels(index, k, widest), k)
    # Places that round to the k-th distance can rank before it.
    radius = F.least("radius_km", F.coalesce(F.col("sure_km") + 0.01, "radius_km"))
    key = ["kind", "level", "y", "x"]
    # A row per request is no table to broadcast, though at 24 bytes a row Spark would do so for some 400,000 requests.
    placed = store(_with_cells(asked.join(sure.hint("merge"), "request_id", "left").withColumn("reach_km", radius), "lat", "lon",
                               _list_level(F.col("reach_km"))))
    parts = store(_parts(placed, key))
    used = parts.select((F.col("kind") == "ALL").alias("any_kind"), "near_level").distinct().collect()

    def levels(any_kind: bool) -> Column:
        return F.array(*(F.lit(r.near_level) for r in used if r.any_kind is any_kind)).cast("array<int>")
    by_cell = _with_cells(found, "latitude", "longitude", F.explode(F.when(F.col("kind") == "ALL", levels(True)).otherwise(levels(False)))) \
        .withColumnsRenamed({"level": "near_level", "y": "near_y", "x": "near_x"})
    near = ["kind", "near_level", "near_y", "near_x"]
    # With all parts of a group in one task, the cells that they have in common are dropped before they are sent.
    cells = _cells_in_reach(parts.repartition(*key)).select(*near, "level", "y", "x", "copies").distinct()
    lists = (cells.hint("merge").join(by_cell, near)
             .select(*key, F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"), F.struct(*columns).alias("place")))
    placed = (placed.join(parts.select(*key, "copies").distinct().hint("merge"), key, "left")
              .select(*key, F.expr("pmod(xxhash64(request_id), copies)").cast("int").alias("copy"),
                      F.struct(*dict.fromkeys(["request_id", "lat", "lon", "reach_km", *request_columns])).alias("request")))
    places = StructType([StructField("rank", IntegerType()), *(index.schema[c] for c in place_columns),
                         StructField("distance_km", DoubleType())])
    schema = StructType([*(asked.schema[c] for c in request_columns), StructField("places", ArrayType(places))])
    key = [*key, "copy"]
    # Every level in use sends the places again. More rows make more tasks, not larger ones.
    partitions = max(partitions, math.ceil((asked.count() + len({r.near_level for r in used}) * found.count()) / ROWS_PER_TASK))
    # Adaptive execution would join small inputs in few tasks, but here the work lies in the pairs.
    return (placed.unionByName(lists, allowMissingColumns=True).repartition(partitions, *key).groupBy(*key)
            .applyInArrow(_ranker(k, request_columns, place_columns), schema))


def nearest_indexed(requests: DataFrame, index: DataFrame, k: int = 1000,
                    place_columns=("poi_id", "name", "data_quality_score")) -> DataFrame:
    """nearest_lists with a row per place; a request without a place in range has no row."""
    return nearest_lists(requests, index, k, place_columns).select("request_id", F.inline("places"))


def nearest_places(requests: DataFrame, places: DataFrame, k: int = 1000,
                   place_columns=("poi_id", "name", "data_quality_score")) -> DataFrame:
    """nearest_indexed for places that are searched once."""
    return nearest_indexed(requests, index_places(places, place_columns), k, place_columns)
