"""Short codes for vectors: every part of a vector becomes the number of its nearest codebook entry.

The nearest entry is found without measuring all of them. Each dimension has the entries'
coordinates in order, and beside each place a bit mask of the entries up to there. The entries
whose coordinate lies within a radius of the point's are the difference of two such masks; the masks of all
dimensions, ANDed, leave the entries in a box around the point. Only these are measured. A
point whose nearest entry is not proven to be in the box tries again with twice the radius.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placekit.session import parquet_store

# Points measured at once; bounds the table of points by entries.
POINTS_AT_ONCE = 20_000
# Points of a batch from which the first radius is estimated.
RADIUS_SAMPLE = 200


class NearestEntry:
    """Exact nearest-entry search in one part's codebook, an integer array of entries by width."""

    def __init__(self, entries: np.ndarray):
        count, width = entries.shape
        order = np.argsort(entries, axis=0, kind="stable")
        self.entries = entries
        self.coordinates = np.take_along_axis(entries, order, 0).T
        own_bit = np.zeros((count, -(-count // 64)), np.uint64)
        own_bit[np.arange(count), np.arange(count) // 64] = np.uint64(1) << (np.arange(count) % 64).astype(np.uint64)
        self.upto = np.zeros((width, count + 1, own_bit.shape[1]), np.uint64)
        self.upto[:, 1:] = np.bitwise_or.accumulate(own_bit[order.T], axis=1)

    def within(self, points: np.ndarray, radius: int) -> np.ndarray:
        """Bit masks of the entries that differ by at most radius in every dimension."""
        found = np.full((len(points), self.upto.shape[2]), ~np.uint64(0))
        for values, upto, x in zip(self.coordinates, self.upto, points.T):
            found &= (upto[np.searchsorted(values, x + radius, side="right")]
                      ^ upto[np.searchsorted(values, x - radius, side="left")])
        return found

    def search(self, points: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Each point's nearest entry, the lower number of equally near ones, and its squared distance."""
        nearest, error = np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
        left = np.arange(len(points))
        widest = int(np.abs(points).max(initial=0) + np.abs(self.entries).max(initial=0))
        while len(left):
            radius = min(radius, widest)
            some = points[left]
            masks = self.within(some, radius).view(np.uint8).reshape(len(left), -1)
            rows, entries = np.nonzero(np.unpackbits(masks, axis=1, bitorder="little")[:, :len(self.entries)])
            distances = np.full((len(left), len(self.entries)), np.iinfo(np.int64).max)
            distances[rows, entries] = ((some[rows] - self.entries[entries]) ** 2).sum(axis=1)
            best = distances.argmin(axis=1)
            least = distances[np.arange(len(left)), best]
            # Whatever lies outside the box is farther away than the radius.
            sure = (least <= radius * radius) | (radius == widest)
            nearest[left[sure]], error[left[sure]] = best[sure], least[sure]
            left, radius = left[~sure], max(1, 2 * radius)
        return nearest, error


def _matrix(values: pa.Array, parts: int) -> np.ndarray:
    """A column of equally long integer lists as an array of vectors by parts by width."""
    flat = values.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(values), -1)
    flat = np.pad(flat, ((0, 0), (0, -flat.shape[1] % parts)))
    return flat.reshape(len(values), parts, -1)


def _assigned(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[tuple]:
    """Batches of at most POINTS_AT_ONCE rows with their points, nearest entries and errors by part."""
    searches = [NearestEntry(entries) for entries in codebooks]
    for whole in batches:
        for at in range(0, whole.num_rows, POINTS_AT_ONCE):
            batch = whole.slice(at, POINTS_AT_ONCE)
            points = _matrix(batch.column("components"), len(codebooks))
            nearest, error = (np.zeros(points.shape[:2], np.int64) for _ in range(2))
            for part, search in enumerate(searches):
                own = points[:, part]
                _, typical = search.search(own[:RADIUS_SAMPLE], np.iinfo(np.int32).max)
                radius = math.isqrt(int(np.quantile(typical, 0.75))) + 1
                nearest[:, part], error[:, part] = search.search(own, radius)
            yield batch, points, nearest, error


def _moved(rows: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks after every entry has moved to the mean of the parts nearest to it, rounded down."""
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(codebooks.shape, np.int64), np.zeros((parts, entries), np.int64)
        for _, points, nearest, _ in _assigned(batches, codebooks):
            for part in range(parts):
                np.add.at(sums[part], nearest[:, part], points[:, part])
                counts[part] += np.bincount(nearest[:, part], minlength=entries)
        cell = np.flatnonzero(np.repeat(counts.ravel(), width))
        yield pa.RecordBatch.from_arrays(
            [pa.array(cell), pa.array(sums.ravel()[cell]), pa.array(np.repeat(counts.ravel(), width)[cell])],
            names=["cell", "total", "points"])

    moved = codebooks.copy().ravel()
    totals = rows.select("components").mapInArrow(add_up, "cell long, total long, points long")
    for cell, total, points in totals.groupBy("cell").agg(F.sum("total"), F.sum("points")).collect():
        moved[cell] = total // points
    return moved.reshape(codebooks.shape)


def encode_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6,
                   scale: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks they refer to (parts by entries by width).

    vectors needs vec_id and embedding (a list of numbers). Components are multiplied by scale and rounded
    down, so that sums and distances are exact and do not depend on how the rows are spread. A codebook
    starts as the parts of the first vectors by vec_id; each round moves its entries to the means of
    the parts nearest to them, and an entry that is nearest to none stays.

    The result has all columns but embedding, with code (an entry number per part) and error (the squared
    distance to the entries, in scaled units); columns of these names are replaced. Left out are null and
    empty vectors, those with a null, NaN or infinite component, and those whose length differs from the first
    one's. A length that parts do not divide is filled up with zeros. Components beyond about
    131,000 count as that. Repeated vectors get the same code each. Fewer vectors than entries make
    smaller codebooks, and an empty table gives an empty result.

    Only the codebooks and their sums pass through the driver.
    """
    largest = float(2 ** 29 - 1)
    finite = F.expr("size(embedding) > 0 and not exists(embedding, "
                    "x -> x is null or isnan(x) or abs(x) = double('infinity'))")
    scaled = F.transform("embedding", lambda x: F.floor(F.least(F.greatest(
        x.cast("double") * scale, F.lit(-largest)), F.lit(largest))).cast("int"))
    others = [c for c in vectors.columns if c not in ("embedding", "code", "error", "components")]
    store = parquet_store(vectors.sparkSession, "vector-codes")
    rows = store(vectors.where(finite).select(*others, scaled.alias("components")))
    first = rows.orderBy(F.asc_nulls_last("vec_id"), "components").select("components").limit(entries).collect()
    length = len(first[0].components) if first else 0
    rows = rows.where(F.size("components") == length)
    start = [r.components for r in first if len(r.components) == length]
    codebooks = _matrix(pa.array(start, pa.list_(pa.int32())), parts).transpose(1, 0, 2) if start else \
        np.zeros((parts, 0, 0), np.int64)
    for _ in range(rounds if start else 0):
        codebooks = _moved(rows, codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, nearest, error in _assigned(batches, codebooks):
            codes = pa.FixedSizeListArray.from_arrays(nearest.ravel().astype(np.int32), parts).cast(pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), codes, pa.array(error.sum(axis=1))],
                                             names=[*others, "code", "error"])

    schema = rows.select(*others, F.col("components").alias("code"), F.lit(0).cast("long").alias("error")).schema
    return rows.mapInArrow(encode, schema), codebooks
