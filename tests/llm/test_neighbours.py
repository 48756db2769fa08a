import math

import numpy as np

from tablewise.llm import neighbours


def brute(rows, step, k):
    usable = [(i, np.array(v, float)) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    ids, matrix = np.array([i for i, _ in usable]), np.array([v for _, v in usable])
    out = {}
    for i, q in usable:
        if i % step == 0:
            order = sorted((-s, j) for s, j in zip((matrix * q).sum(axis=1).tolist(), ids.tolist()) if j != i)
            out[i] = [(j, -s) for s, j in order[:k]]
    return out


def found(table):
    out = {}
    for r in table.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def test_recall_on_embeddings(spark, data_dir):
    source = f"{data_dir}/sf0.1"
    rows = [tuple(r)[:2] for r in spark.read.parquet(f"{source}/embeddings.parquet").select("vec_id", "embedding").collect()]
    want, got = brute(rows, 20, 20), found(neighbours.nearest_job(spark, source))
    assert got.keys() == want.keys()
    assert all(len(x) == 20 for x in got.values())
    hits = sum(len({i for i, _ in want[q]} & {i for i, _ in got[q]}) for q in want)
    assert hits >= 0.95 * 20 * len(want)


def test_odd_vectors(spark):
    rows = [(0, [1.0, 2.0]), (20, [1.0, 2.0]), (40, [0.0, 0.0]), (60, None), (80, [float("nan"), 1.0]), (100, [None, 1.0])]
    rows += [(i, [1.0, 2.0]) for i in range(201, 261)] + [(300, [3.0, -1.0]), (301, [float("inf"), 1.0]), (302, [-1.0, -1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = found(neighbours.nearest(table, table.where("vec_id % 20 = 0")))
    assert got == brute(rows, 20, 20)
    assert neighbours.nearest(table.limit(0), table.limit(0)).count() == 0
    few = table.where("vec_id in (0, 300, 302)")
    assert found(neighbours.nearest(few, few)).keys() == {0, 300, 302}


def test_ties_go_to_the_smaller_ids_and_lengths_stay_apart(spark):
    # Different vectors that all score 1 against the query, in an order that is not that of their ids.
    tied = [(k * 37 % 101, [1.0, float(k), -float(k)]) for k in range(1, 101)]
    rows = [*tied, (200, [1.0, 0.0, 0.0]), (300, [2.0, 1.0]), (301, [1.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    got = neighbours.nearest(table, table.where("vec_id in (200, 300)")).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id, r.score) for r in got] == [*((200, k, 1.0) for k in range(1, 21)), (300, 301, 3.0)]


def test_the_index_is_searched_in_part_where_vectors_cluster(spark, monkeypatch):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((60, 32))
    table = centres[rng.integers(0, 60, 6000)] + 0.05 * rng.standard_normal((6000, 32))
    table /= np.linalg.norm(table, axis=1)[:, None]
    rows = [(i, v.tolist()) for i, v in enumerate(table)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    compared = spark.sparkContext.accumulator(0)
    best = neighbours._best

    def counted(cell, asked, keep):
        compared.add(len(cell) * len(asked))
        return best(cell, asked, keep)

    monkeypatch.setattr(neighbours, "CELL_ROWS", 100)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 50)
    monkeypatch.setattr(neighbours, "_best", counted)
    got, want = found(neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"))), brute(rows, 20, 20)
    hits = sum(len({i for i, _ in want[q]} & {i for i, _ in got[q]}) for q in want)
    assert hits >= 0.9 * 20 * len(want)
    assert 0 < compared.value < 0.5 * len(want) * 6000
