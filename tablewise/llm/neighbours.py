"""Nearest vectors by inner product, found through a few stable projections.

Vectors are lifted to one length (one more component makes up what a vector
lacks to the longest), so the largest inner product is the smallest distance,
and projected on a few random Gaussian directions.  A kd-tree cuts the projected
space into cells.  A query first verifies the vectors of the cells next to it,
then goes on outwards until a chi-square test says that farther cells can hardly
hold a nearer vector: projected, a squared distance d2 spreads as d2 times a
chi-square variable, so a vector beyond ``quantile * d2`` is nearer than ``d2``
with a probability below ``1 - confidence``.

The tree's cuts are fitted on at most ``FIT_ROWS`` vectors, which only balances
the cells; every vector is indexed.  Equal vectors are searched once and share
their score, so a vector that a large part of the rows hold costs no more.

Defined cases: vectors that are null, zero, or hold a null or non-finite
component take no part; vectors of different lengths are searched apart; repeated ids count as one candidate for each of their vectors; ties go to the
smaller id; an empty table gives an empty result.
"""

from __future__ import annotations

from functools import reduce
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewise.llm.common import staged

NEIGHBOURS = 20
QUERY_STEP = 20
DIRECTIONS = 8
CONFIDENCE = 0.98
CELL_ROWS = 2_000
FIT_ROWS = 50_000
#: Cells each query verifies before the first test.
FIRST_CELLS = 4
#: Queries compared with a cell by one task; a cell goes to as many tasks as the queries sent to it need.
QUERY_BLOCK = 20_000
#: Queries, and pairs scored again, that a task holds at once.
QUERIES_AT_ONCE = 1_024
PAIRS_AT_ONCE = 1 << 17
SEED = 7

FOUND = "query_id long, ids array<long>, score double"


def chi_square_quantile(degrees: int, confidence: float) -> float:
    """By the cube-root normal approximation."""
    spread = 2 / (9 * degrees)
    return degrees * (1 - spread + NormalDist().inv_cdf(confidence) * spread**0.5) ** 3


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A list column of equally long vectors as rows of doubles."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(flat), -1) if len(flat) else values.reshape(0, 1)


class ProjectedCells:
    """The cells of a kd-tree over projected vectors."""

    def __init__(self, sample: np.ndarray, longest: float, cells: int):
        size = sample.shape[1]
        self.longest = longest
        self.directions = np.random.default_rng(SEED).standard_normal((size + 1, DIRECTIONS))
        self.low = np.full((1, DIRECTIONS), -np.inf)
        self.high = np.full((1, DIRECTIONS), np.inf)
        self.cuts: list[tuple[np.ndarray, np.ndarray]] = []  # by level: dimension and value of each cell's cut
        rows = self.project(sample)
        cell = np.zeros(len(rows), np.int64)
        while len(self.low) < cells:
            members = [rows[cell == c] for c in range(len(self.low))]
            dims = np.array([m.var(axis=0).argmax() if len(m) else 0 for m in members])
            values = np.array([np.median(m[:, d]) if len(m) else 0.0 for m, d in zip(members, dims)])
            self.cuts.append((dims, values))
            cell = 2 * cell + (rows[np.arange(len(rows)), dims[cell]] > values[cell])
            low, high = np.repeat(self.low, 2, axis=0), np.repeat(self.high, 2, axis=0)
            at = np.arange(len(dims))
            high[2 * at, dims] = np.minimum(high[2 * at, dims], values)
            low[2 * at + 1, dims] = np.maximum(low[2 * at + 1, dims], values)
            self.low, self.high = low, high

    def project(self, vectors: np.ndarray) -> np.ndarray:
        lacking = np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(axis=1), 0))
        return np.column_stack([vectors, lacking]) @ self.directions

    def project_queries(self, queries: np.ndarray) -> np.ndarray:
        """Queries as vectors of the common length, which changes no order."""
        scale = self.longest / np.linalg.norm(queries, axis=1)
        return (queries * scale[:, None]) @ self.directions[:-1]

    def cell_of(self, vectors: np.ndarray) -> np.ndarray:
        rows, cell = self.project(vectors), np.zeros(len(vectors), np.int64)
        for dims, values in self.cuts:
            cell = 2 * cell + (rows[np.arange(len(rows)), dims[cell]] > values[cell])
        return cell

    def gaps(self, queries: np.ndarray) -> np.ndarray:
        """Squared projected distance of each query from each cell."""
        points = self.project_queries(queries)[:, None, :]
        outside = np.maximum(np.maximum(self.low - points, points - self.high), 0)
        return (outside**2).sum(axis=2)


def _usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    vector = F.col(vector_column).cast("array<double>")
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        vectors.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector"))
        .where("id is not null and vector is not null")
        .where(whole & F.exists("vector", lambda x: x != 0))
    )


def _best(cell: pa.Table, asked: pa.Table, keep: int) -> pa.Table:
    """For each query sent to a cell, its ``keep`` best vectors that reach the query's bound."""
    rows, queries = _matrix(cell["vector"]), _matrix(asked["query"])
    least_id = np.array([ids[0].as_py() for ids in cell["ids"]], np.int64)
    none = np.empty(0, np.int64)
    found = [(none, none, none.astype(float))]
    if len(rows):
        n = min(keep, len(rows))
        for at in range(0, len(queries), QUERIES_AT_ONCE):
            part = queries[at : at + QUERIES_AT_ONCE]
            products = part @ rows.T
            last = np.partition(products, len(rows) - n, axis=1)[:, len(rows) - n]
            # A matrix product rounds in its own way, so all that may reach the last place are scored again.
            slack = 1e-12 * np.linalg.norm(part, axis=1) * np.linalg.norm(rows, axis=1).max()
            query, row = np.nonzero(products >= (last - slack)[:, None])
            # Summed row by row, so that a pair scores the same wherever it meets.
            steps = range(0, len(query), PAIRS_AT_ONCE)
            pairs = [(query[k : k + PAIRS_AT_ONCE], row[k : k + PAIRS_AT_ONCE]) for k in steps]
            score = np.concatenate([(rows[r] * part[q]).sum(axis=1) for q, r in pairs])
            order = np.lexsort([least_id[row], -score, query])
            starts = np.searchsorted(query[order], np.arange(len(part)))
            kept = order[np.arange(len(order)) - starts[query[order]] < n]
            found.append((query[kept] + at, row[kept], score[kept]))
    query, row, score = (np.concatenate(c) for c in zip(*found))
    better = score >= asked["bound"].to_numpy()[query]
    return pa.table(
        {
            "query_id": asked["query_id"].take(pa.array(query[better])),
            "ids": cell["ids"].take(pa.array(row[better])),
            "score": score[better],
        }
    )


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    neighbours: int = NEIGHBOURS,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """``query_id, rank, vec_id, score`` of each query's nearest found; a query is no candidate of its own."""
    usable, queries = (_usable(table, id_column, vector_column) for table in (vectors, queries))
    sizes = [r[0] for r in usable.select(F.size("vector")).distinct().collect()]
    parts = [_nearest_of_size(usable, queries, neighbours, size) for size in sorted(sizes) or [1]]
    return reduce(DataFrame.unionAll, parts)


def _nearest_of_size(usable: DataFrame, queries: DataFrame, neighbours: int, size: int) -> DataFrame:
    """As ``nearest``, among vectors of one length."""
    usable = usable.where(F.size("vector") == size)
    # Of equal vectors, no query needs more than the smallest ids; the limit applies before the shuffle.
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    distinct = staged(
        usable.distinct()
        .withColumn("place", place)
        .where(F.col("place") <= neighbours + 1)
        .groupBy("vector")
        .agg(F.array_sort(F.collect_list("id")).alias("ids"))
    )
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    rows, longest = distinct.agg(F.count("*"), F.max(length)).first()
    sample = distinct.select("vector").orderBy(F.xxhash64("vector")).limit(FIT_ROWS).toArrow()["vector"]
    index = ProjectedCells(_matrix(sample).reshape(-1, size), longest or 1.0, -(-rows // CELL_ROWS))

    def with_cell(batches):
        for batch in batches:
            cell = pa.array(index.cell_of(_matrix(batch.column(0)).reshape(-1, size)))
            yield pa.RecordBatch.from_arrays([*batch.columns, cell], [*batch.schema.names, "cell"])

    cells = staged(distinct.mapInArrow(with_cell, "vector array<double>, ids array<long>, cell long"))
    asked = staged(
        queries.where(F.size("vector") == size)
        .select(F.col("id").alias("query_id"), F.col("vector").alias("query"))
        .dropDuplicates(["query_id"])
    )
    limit = chi_square_quantile(DIRECTIONS, CONFIDENCE)

    def visits(batches, tested):
        """Each query with the cells to verify: the next ones, or all farther ones that the test leaves."""
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part = batch.slice(at, 1024)
                vectors_, bound = _matrix(part.column(1)), part.column(2).to_numpy(zero_copy_only=False)
                gaps = index.gaps(vectors_)
                near = np.zeros(gaps.shape, bool)
                few = np.argsort(gaps, axis=1, kind="stable")[:, :FIRST_CELLS]
                np.put_along_axis(near, few, True, axis=1)
                if tested:
                    cosine = bound / (index.longest * np.linalg.norm(vectors_, axis=1))
                    distance = 2 * index.longest**2 * (1 - cosine)
                    near = ~near & ~(gaps > limit * distance[:, None])
                who, cell = np.nonzero(near)
                who = pa.array(who)
                yield pa.RecordBatch.from_arrays(
                    [*(c.take(who) for c in part.columns), pa.array(cell)],
                    ["query_id", "query", "bound", "cell"],
                )

    def verified(bounded: DataFrame, tested: bool) -> DataFrame:
        sent = bounded.select("query_id", "query", "bound").mapInArrow(
            lambda batches: visits(batches, tested),
            "query_id long, query array<double>, bound double, cell long",
        )
        blocks = staged(sent.groupBy("cell").agg(F.ceil(F.count("*") / QUERY_BLOCK).alias("blocks")))
        spread = cells.join(blocks, "cell").select(
            "vector", "ids", "cell", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block")
        )
        dealt = sent.join(blocks, "cell").select(
            "query_id", "query", "bound", "cell", F.pmod(F.xxhash64("query_id"), "blocks").alias("block")
        )
        return staged(
            spread.groupBy("cell", "block")
            .cogroup(dealt.groupBy("cell", "block"))
            .applyInArrow(lambda a, b: _best(a, b, neighbours + 1), FOUND)
        )

    def ranked(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
        return (
            found.select("query_id", F.explode("ids").alias("vec_id"), "score")
            .where("vec_id != query_id")
            .groupBy("query_id", "vec_id")
            .agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score")
        )

    start = verified(asked.withColumn("bound", F.lit(float("-inf"))), False)
    worst = ranked(start).where(F.col("rank") == neighbours).select(F.col("query_id").alias("of"), "score")
    bounded = asked.join(worst, F.col("query_id") == F.col("of"), "left").withColumn(
        "bound", F.coalesce("score", F.lit(float("-inf")))
    )
    return ranked(start.unionAll(verified(bounded, True)))


def nearest_job(spark: SparkSession, source: str) -> DataFrame:
    """Neighbours of every twentieth vector of a source folder among all its vectors."""
    vectors = spark.read.parquet(f"{source}/embeddings.parquet")
    return nearest(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
