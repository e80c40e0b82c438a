"""Near-duplicate embeddings by cosine similarity."""

import functools
import hashlib
import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.components import connected_components
from tidepool.session import checkpoint_root, ship_package

#: Rows of a tile that are compared with another tile at once.
STRIP = 512


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(np.float64)


def _moments(width: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((width, width))
    for batch in batches:
        unit = _matrix(batch.column(0), width)
        total += unit.T @ unit
    yield pa.record_batch({"place": np.arange(width * width), "value": total.ravel()})


def _rotated(axes: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        unit = _matrix(batch.column("unit"), len(axes)) + 0.0  # makes -0.0 and 0.0 one value
        turned = unit @ axes
        flat = pa.array(turned.ravel())
        rows = pa.ListArray.from_arrays(np.arange(0, turned.size + 1, len(axes), dtype=np.int32), flat)
        same = pa.array([hashlib.blake2b(row.tobytes(), digest_size=16).digest() for row in unit], pa.binary())
        yield pa.record_batch({"id": batch.column("id"), "same": same, "unit": rows, "lead": turned[:, 0]})


def _joined(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Gives both ends of every link one label, the smallest that links reach."""
    while len(a):
        low = np.minimum(labels[a], labels[b])
        before = labels.copy()
        # The label that a node had also points at a node, which moves along with it.
        for ends in (a, b):
            np.minimum.at(labels, before[ends], low)
            np.minimum.at(labels, ends, low)
        while (labels != labels[labels]).any():
            labels[:] = labels[labels]
        apart = labels[a] != labels[b]
        a, b = a[apart], b[apart]


def _tile_links(least: float, lead: int, width: int, table: pa.Table) -> pa.Table:
    """Links within a pair of tiles: for each linked vector its number and one id it is joined with.

    A link to a vector counts once for each of its ``copies``.

    The dot product of the ``lead`` first dimensions, plus the product of the norms of the
    rest, is the most that a cosine can reach. The norm stands as one more dimension, so one
    small matrix product gives the bound for a whole strip; pairs that stay below ``least``
    stop there. The others are finished in double precision.
    """
    table = table.sort_by([("side", "ascending"), ("id", "ascending")])
    ids, second = table["id"].to_numpy(), table["side"].to_numpy().astype(bool)
    unit, copies = _matrix(table["unit"], width), table["copies"].to_numpy()
    bound = np.c_[unit[:, :lead], np.linalg.norm(unit[:, lead:], axis=1)].astype(np.float32)
    rows = np.flatnonzero(~second)
    columns = np.flatnonzero(second) if second.any() else rows
    number, labels = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for start in range(0, len(rows), STRIP):
        strip = rows[start:start + STRIP]
        i, j = np.nonzero(bound[strip] @ bound[columns].T >= least - 1e-5)
        a, b = strip[i], columns[j]
        if not second.any():
            a, b = a[a < b], b[a < b]
        for part in range(0, len(a), 1 << 16):
            x, y = a[part:part + (1 << 16)], b[part:part + (1 << 16)]
            found = np.einsum("ij,ij->i", unit[x], unit[y]) >= least
            x, y = x[found], y[found]
            for one, other in ((x, y), (y, x)):
                number += np.bincount(one, copies[other], len(ids)).astype(np.int64)
            _joined(labels, x, y)
    linked = np.flatnonzero(number)
    return pa.table({"id": ids[linked], "n": number[linked], "near": ids[labels[linked]]})


def _near_tiles(edges: list, most: float, reach: float) -> list[tuple[int, int, int, int, int]]:
    """Slices in order of their ``low`` edge, cut into tiles of at most ``most`` rows or so.

    Returns for each slice its number, its first tile, how many it has, and the first and
    last of the tiles that lie within ``reach``. Equal leading coordinates share a slice,
    however many there are, so rows of a large one are dealt out to its tiles by id.
    """
    parts = [math.ceil(edge.rows / most) for edge in edges]
    starts = list(accumulate(parts, initial=0))
    lows = [edge.low for edge in edges]
    last = [bisect_right(lows, edge.high + reach) - 1 for edge in edges]
    return [(edge.slice, starts[i], parts[i], starts[bisect_left(last, i)], starts[last[i] + 1] - 1) for i, edge in enumerate(edges)]


def _compared(unit: DataFrame, width: int, least: float, lead: int, tile: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All pairs of the unit vectors ``id, unit`` of one width.

    Returns the rows as ``id, same`` (equal for equal vectors), the distinct vectors as
    ``id`` (the smallest), ``same, copies`` and their links (see ``_tile_links``).
    """
    spark, lead = unit.sparkSession, min(lead, width)
    sums = (unit.select("unit").mapInArrow(functools.partial(_moments, width), "place long, value double")
            .groupBy("place").agg(F.sum("value").alias("value")).collect())
    moments = np.zeros(width * width)
    for row in sums:
        moments[row.place] = row.value
    axes = np.linalg.eigh(moments.reshape(width, width))[1][:, ::-1]
    id_type = unit.schema["id"].dataType.simpleString()
    turned = unit.mapInArrow(functools.partial(_rotated, axes), f"id {id_type}, same binary, unit array<double>, lead double").checkpoint()
    distinct = (turned.groupBy("same").agg(F.min("id").alias("id"), F.count("*").alias("copies"),
                                           F.min_by(F.struct("unit", "lead"), "id").alias("v"))
                .select("id", "same", "copies", "v.unit", "v.lead").checkpoint())

    slices = math.ceil(distinct.count() / tile)
    cuts = distinct.approxQuantile("lead", [i / slices for i in range(1, slices)], 0.1 / slices) if slices > 1 else []

    @F.pandas_udf("int")
    def slice_of(lead: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, lead, side="right"))

    sliced = distinct.select("id", "copies", "unit", "lead", slice_of("lead").alias("slice"))
    edges = sliced.groupBy("slice").agg(F.count("*").alias("rows"), F.min("lead").alias("low"), F.max("lead").alias("high")).orderBy("slice").collect()
    near = spark.createDataFrame(_near_tiles(edges, 1.25 * tile, math.sqrt(2 - 2 * least) + 1e-6),
                                 "slice int, start int, parts int, first int, last int")
    # One row for each ``tile`` vectors or so, hence small enough for every task.
    placed = (sliced.join(F.broadcast(near), "slice").withColumn("tile", F.col("start") + F.pmod(F.xxhash64("id"), "parts").cast("int"))
              .withColumn("other", F.explode(F.sequence("first", "last"))))
    links = (placed.select(F.least("tile", "other").alias("a"), F.greatest("tile", "other").alias("b"),
                           (F.col("other") < F.col("tile")).alias("side"), "id", "copies", "unit").groupBy("a", "b")
            .applyInArrow(lambda pair: _tile_links(least, lead, width, pair), f"id {id_type}, n long, near {id_type}")
             .checkpoint())
    return turned.select("id", "same"), distinct.select("id", "same", "copies"), links


def similar_vectors(vectors: DataFrame, least: float = 0.95, lead: int = 12, tile: int = 8192,
                    key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Links and groups of vectors whose cosine is at least ``least``, over all pairs.

    Vectors of one direction are compared as one, with their number, so any number of exact
    copies costs as much as one. Unit vectors are turned to their principal axes, so the
    leading dimensions hold most of what tells them apart, and cut into tiles of about
    ``tile`` rows along the first axis; ties there are dealt out by id. Unit vectors with
    that cosine are at most ``sqrt(2 - 2 * least)`` apart on any axis, so only tiles that
    near are paired; each pair is one group of about ``2 * tile`` rows for a task (see
    ``_tile_links``). A task returns counts and one join for each linked vector, never the
    pairs. Work still grows with the square of the distinct vectors that lie near each
    other; larger tiles copy each row less often.

    Vectors of each width are compared among themselves, one width after the other. Those
    that are null, zero, or hold null or non-finite numbers link with nothing. Ids must be
    unique and not null.

    Returns ``key, n_links, component_id`` (the smallest key that links reach, its own
    included) and ``kept`` (whether the row is that one).
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    numbers = F.transform(vector, lambda x: x.cast("double"))
    norm = F.sqrt(F.aggregate(numbers, F.lit(0.0), lambda total, x: total + x * x))
    bad = F.exists(numbers, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    good = F.coalesce(~bad & (F.size("numbers") > 0) & (F.col("norm") > 0), F.lit(False))
    measured = vectors.select(F.col(key).alias("id"), numbers.alias("numbers"), norm.alias("norm"))
    usable = measured.where(good)
    alone = measured.where(~good).select(F.col("id").alias(key), F.lit(0).cast("long").alias("n_links"),
                                         F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    widths = sorted(row.width for row in usable.select(F.size("numbers").alias("width")).distinct().collect())
    if not widths:
        return alone
    unit = usable.select("id", F.transform("numbers", lambda x: x / F.col("norm")).alias("unit"))
    compared = [_compared(unit.where(F.size("unit") == width), width, least, lead, tile) for width in widths]
    rows, distinct, links = (functools.reduce(DataFrame.union, parts) for parts in zip(*compared))
    found = (distinct.join(links.groupBy("id").agg(F.sum("n").alias("n")), "id", "left")
             .join(connected_components(links, "id", "near"), "id", "left")
             .select("same", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component")))
    return rows.join(found, "same").select(F.col("id").alias(key), "n_links", F.col("component").alias("component_id"),
                                           (F.col("component") == F.col("id")).alias("kept")).union(alone)
