"""Near-duplicate vectors by lattice hashing.

Each table projects the vectors on a few random directions and rounds every
eight projections to the nearest point of the E8 lattice, the densest one of
eight dimensions; the points together name a cell.  Two vectors meet in a table
if they share a cell, or if one lies in the neighbouring cell that the other is
nearest to.  Pairs that met are verified by their cosine.  The width of the
cells follows the number of rows, so that cells do not fill up as the table
grows, and the number of tables follows from the width: a pair exactly at the
threshold meets in one of them with probability ``RECALL``, closer pairs nearly
always.

Groups of close copies would meet in all their pairs.  So vectors are first
gathered round one that shares most of their cells, within half the threshold's
angle; all vectors of such a *core* link with each other, and cores are compared
as a whole wherever their radius leaves no doubt.  Only doubtful pairs of cores
are compared vector by vector.

Defined cases: vectors that are null, zero or hold a null or non-finite
component, and those without a label, link with nothing and keep their own id as
component; vectors of different lengths never link; rows that repeat an id count
one by one; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm.common import let, staged
from tablewise.llm.components import components

THRESHOLD = 0.93
#: Least probability that a pair at the threshold meets in some table.
RECALL = 0.98
SEED = 11
#: Cells that unit vectors spread over if one block of projections is cut at width 1.5 (measured).
CELLS_AT_WIDTH = 1_800
WIDTH = 1.5
#: Angles are off by less than this.
ROUNDING = 1e-6

KEYS = "row long, label string, cell long, home boolean"


def nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest whole-number points whose coordinates have an even sum."""
    point = np.rint(x)
    odd = np.nonzero(point.sum(axis=1) % 2)[0]
    off = x[odd] - point[odd]
    worst = np.abs(off).argmax(axis=1)
    point[odd, worst] += np.where(off[np.arange(len(odd)), worst] >= 0, 1, -1)
    return point


def nearest_e8(x: np.ndarray) -> np.ndarray:
    """The nearest E8 points: whole numbers of even sum, or all of them moved by a half."""
    whole, half = nearest_even(x), nearest_even(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(closer[:, None], whole, half)


def _cells(x: np.ndarray, blocks: int, factors: np.ndarray) -> np.ndarray:
    """Numbers of the cells of projected rows: the home cell, then one neighbour by each block."""
    home, moved = [], []
    for b in range(blocks):
        part, by = x[:, 8 * b : 8 * b + 8], factors[8 * b : 8 * b + 8]
        point = nearest_e8(part)
        off = part - point
        off /= np.maximum(np.linalg.norm(off, axis=1, keepdims=True), 1e-12)
        neighbour = nearest_e8(point + off)
        home.append((2 * point).astype(np.int64) @ by)
        moved.append((2 * neighbour).astype(np.int64) @ by - home[-1])
    start = np.sum(home, axis=0)
    return np.column_stack([start, *(start + m for m in moved)])


def _factors(blocks: int) -> np.ndarray:
    return np.random.default_rng(SEED).integers(1 << 40, 1 << 62, 8 * blocks) | 1


def tables_for(rows: int, threshold: float = THRESHOLD) -> tuple[int, float, int]:
    """Blocks of eight projections, cell width and number of tables for so many rows."""
    rows = max(2, rows)
    blocks = max(1, math.ceil(math.log(rows) / math.log(CELLS_AT_WIDTH)))
    width = WIDTH * (CELLS_AT_WIDTH**blocks / rows) ** (1 / (8 * blocks))
    # Projections of two unit vectors are normal and correlate by their cosine, whatever the length.
    rng = np.random.default_rng(SEED)
    a, other = rng.standard_normal((2, 20_000, 8 * blocks))
    b = threshold * a + math.sqrt(1 - threshold**2) * other
    shift = rng.random(8 * blocks)
    x, y = (_cells(p / width + shift, blocks, _factors(blocks)) for p in (a, b))
    met = ((x == y[:, :1]) | (y == x[:, :1])).any(axis=1).mean()
    return blocks, width, math.ceil(math.log(1 - RECALL) / math.log(1 - min(met, 1 - 1e-9)))


def _keys(vectors: DataFrame, blocks: int, width: float, tables: int) -> DataFrame:
    """The home cell of every vector and its neighbours, in every table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = _factors(blocks)
        for batch in batches:
            column = batch.column(2)
            lengths = np.diff(column.offsets.to_numpy())
            flat = column.flatten().to_numpy(zero_copy_only=False)
            starts = np.concatenate([[0], np.cumsum(lengths)[:-1]]).astype(np.int64)
            for size in np.unique(lengths):
                at = np.nonzero(lengths == size)[0]
                unit = flat[starts[at][:, None] + np.arange(size)]
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                rng = np.random.default_rng([SEED, size])
                for table in range(tables):
                    directions = rng.standard_normal((size, 8 * blocks)) / width
                    cells = _cells(unit @ directions + rng.random(8 * blocks), blocks, factors)
                    cells += int(size) * 1_000_003 + table
                    own = pa.array(np.repeat(at, blocks + 1))
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0).take(own),
                            batch.column(1).take(own),
                            pa.array(cells.ravel()),
                            pa.array(np.tile(np.arange(blocks + 1) == 0, len(at))),
                        ],
                        ["row", "label", "cell", "home"],
                    )

    return vectors.select("row", "label", "vector").mapInArrow(run, KEYS)


def _dot(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)


def _with_cosine(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """``pairs`` (of rows ``a`` and ``b``) with their ``cosine``."""
    left = vectors.select(F.col("row").alias("a"), F.col("vector").alias("va"), F.col("norm").alias("na"))
    right = vectors.select(F.col("row").alias("b"), F.col("vector").alias("vb"), F.col("norm").alias("nb"))
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .where(F.size("va") == F.size("vb"))
        .withColumn("cosine", _dot("va", "vb") / (F.col("na") * F.col("nb")))
        .drop("va", "na", "vb", "nb")
    )


def _cores(keys: DataFrame, vectors: DataFrame, reach: float) -> DataFrame:
    """``row, unit, angle``: each vector with the middle of its core, or itself, and the angle between them."""
    home = keys.where("home").select("row", "label", "cell")
    first = home.groupBy("label", "cell").agg(F.min("row").alias("first"))
    shared = home.join(first, ["label", "cell"]).groupBy("row", "first").agg(F.count("*").alias("n"))
    asked = (
        shared.groupBy(F.col("row").alias("b"))
        .agg(F.max(F.struct("n", (-F.col("first")).alias("first"))).alias("most"))
        .select("b", (-F.col("most.first")).alias("a"))
        .where("a != b")
    )
    angle = F.acos(F.least(F.col("cosine"), F.lit(1.0)))
    near = staged(_with_cosine(asked, vectors).select("a", "b", angle.alias("angle")).where(F.col("angle") <= reach))
    # The middle of a core belongs to no other one.
    kept = near.join(near.select(F.col("b").alias("a")), "a", "left_anti")
    return staged(
        vectors.select("row")
        .join(kept, F.col("row") == F.col("b"), "left")
        .select("row", F.coalesce("a", "row").alias("unit"), F.coalesce("angle", F.lit(0.0)).alias("angle"))
    )


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = THRESHOLD,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``."""
    values = F.col(vector_column).cast("array<double>")
    rows = staged(
        vectors.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(id_column).cast("long").alias("vec_id"),
            F.col(label_column).cast("string").alias("label"),
            values.alias("vector"),
        )
    )
    whole = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    # Scaled by their largest component, so that no square overflows.
    scaled = let(F.array_max(F.transform("vector", F.abs)), lambda most: F.transform("vector", lambda x: x / most))
    usable = (
        rows.where("label is not null and vector is not null")
        .where(whole & F.exists("vector", lambda x: x != 0))
        .withColumn("vector", scaled)
        .withColumn("norm", F.sqrt(_dot("vector", "vector")))
    )
    keys = staged(_keys(usable, *tables_for(usable.count(), threshold)))
    limit = math.acos(threshold)
    members = _cores(keys, usable, limit / 2 - ROUNDING)
    units = staged(members.groupBy("unit").agg(F.count("*").alias("size"), F.max("angle").alias("radius")))

    cells = keys.join(members.select("row", "unit"), "row").groupBy("label", "cell", "unit").agg(F.max("home").alias("home"))
    cells = staged(cells)
    pairs = (
        cells.where("home")
        .select("label", "cell", F.col("unit").alias("x"))
        .join(cells.select("label", "cell", F.col("unit").alias("y")), ["label", "cell"])
        .where("x != y")
        .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
        .distinct()
    )
    angle = F.acos(F.greatest(F.least(F.col("cosine"), F.lit(1.0)), F.lit(-1.0)))
    of = lambda side: units.select(F.col("unit").alias(side), F.col("size").alias(f"size_{side}"), F.col("radius").alias(f"radius_{side}"))
    spread = F.col("radius_a") + F.col("radius_b")
    compared = staged(
        _with_cosine(pairs, usable)
        .withColumn("angle", angle)
        .join(of("a"), "a")
        .join(of("b"), "b")
        .withColumn(
            "linked",
            F.when(spread == 0, F.col("cosine") >= threshold)
            .when(F.col("angle") + spread <= limit - ROUNDING, True)
            .when(F.col("angle") - spread > limit + ROUNDING, False),
        )
        .where("linked or linked is null")
        .select("a", "b", "size_a", "size_b", "linked")
    )
    # Pairs of cores at the edge: every vector of one against every vector of the other.
    inside = lambda unit, row: members.select(F.col("unit").alias(unit), F.col("row").alias(row))
    doubtful = compared.where("linked is null").select(F.col("a").alias("unit_a"), F.col("b").alias("unit_b"))
    doubtful = doubtful.join(inside("unit_a", "a"), "unit_a").join(inside("unit_b", "b"), "unit_b")
    verified = staged(_with_cosine(doubtful, usable).where(F.col("cosine") >= threshold).select("a", "b", "unit_a", "unit_b"))

    sure = compared.where("linked")
    roots = components(sure.select("a", "b").unionAll(verified.select(F.col("unit_a").alias("a"), F.col("unit_b").alias("b"))))
    to_units = (
        sure.select(F.explode(F.array(F.struct(F.col("a").alias("unit"), F.col("size_b").alias("n")), F.struct(F.col("b").alias("unit"), F.col("size_a").alias("n")))).alias("l"))
        .groupBy("l.unit")
        .agg(F.sum("l.n").alias("by_unit"))
    )
    to_rows = verified.select(F.explode(F.array("a", "b")).alias("row")).groupBy("row").agg(F.count("*").alias("by_row"))
    found = (
        members.join(units.select("unit", "size"), "unit")
        .join(to_units, "unit", "left")
        .join(to_rows, "row", "left")
        .join(roots, F.col("unit") == F.col("node"), "left")
        .select(
            "row",
            (F.col("size") - 1 + F.coalesce("by_unit", F.lit(0)) + F.coalesce("by_row", F.lit(0))).alias("n_links"),
            F.coalesce("root", "unit").alias("root"),
        )
    )
    all_rows = staged(
        rows.select("row", "vec_id")
        .join(found, "row", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("root", "row").alias("root"))
    )
    least = all_rows.groupBy("root").agg(F.min("vec_id").alias("component_id"))
    return all_rows.join(least, "root").select(
        "vec_id", "n_links", "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def near_duplicate_vectors_job(spark: SparkSession, source: str) -> DataFrame:
    """Near-duplicate vectors of a source folder, compared within their label."""
    return near_duplicate_vectors(spark.read.parquet(f"{source}/embeddings.parquet"))
