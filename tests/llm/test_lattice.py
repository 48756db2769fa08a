import numpy as np

from tablewise.llm import lattice


def plain(rows, threshold=lattice.THRESHOLD):
    """Links, components and kept flags by comparing all pairs."""
    n = len(rows)

    def good(v):
        return v is not None and all(x is not None and np.isfinite(x) for x in v) and any(v)

    root, links = list(range(n)), [0] * n

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(n):
        for j in range(i):
            (_, a, la), (_, b, lb) = rows[i], rows[j]
            if la is None or la != lb or not good(a) or not good(b) or len(a) != len(b):
                continue
            a, b = np.array(a), np.array(b)
            if a @ b / np.sqrt((a @ a) * (b @ b)) >= threshold:
                links[i] += 1
                links[j] += 1
                root[find(i)] = find(j)
    least = {}
    for i, (key, _, _) in enumerate(rows):
        least[find(i)] = min(key, least.get(find(i), key))
    return sorted((rows[i][0], links[i], least[find(i)], rows[i][0] == least[find(i)]) for i in range(n))


def found(spark, rows):
    table = spark.createDataFrame(
        [(*r, "x", 1) for r in rows], "vec_id long, embedding array<double>, label int, cell string, row int"
    )
    return sorted(map(tuple, lattice.near_duplicate_vectors(table.repartition(3)).collect()))


def test_decodes_to_the_nearest_lattice_point():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(500, 8)) * 2
    point = lattice.nearest_e8(x)
    assert ((2 * point) % 1 == 0).all() and (point.sum(axis=1) % 2 == 0).all()
    assert ((x - point) ** 2).sum(axis=1).max() <= 1 + 1e-9  # the lattice's covering radius
    shifts = np.vstack([lattice.nearest_e8(rng.normal(size=(2000, 8))), np.zeros((1, 8))])
    for v, p in zip(x[:50], point[:50]):
        assert ((v - p) ** 2).sum() <= ((v - p - shifts) ** 2).sum(axis=1).min() + 1e-9


def test_copies_and_odd_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=16).tolist(), i % 3) for i in range(150)]
    middle = rng.normal(size=16)
    middle /= np.linalg.norm(middle)
    # A tight group, one of a wider noise, and a chain of turning vectors.
    rows += [(1000 + i, (middle + rng.normal(size=16) * 0.01).tolist(), 1) for i in range(60)]
    rows += [(2000 + i, (-middle * 3 + rng.normal(size=16) * 0.1).tolist(), 1) for i in range(30)]
    turn = [[float(np.cos(a)), float(np.sin(a)), *[0.0] * 14] for a in np.arange(12) * 0.25]
    rows += [(3000 + i, v, 2) for i, v in enumerate(turn)]
    rows += [(4000, None, 1), (4001, [0.0] * 16, 1), (4002, [float("nan")] * 16, 1), (4003, [], 1)]
    rows += [(4004, [1.0, None, 2.0], 1), (4005, middle.tolist(), None), (4006, middle.tolist()[:5], 1)]
    rows += [(1000, middle.tolist(), 1), (4007, (middle * 1e200).tolist(), 0), (4008, [float("inf")] + [1.0] * 15, 1)]
    got, want = found(spark, rows), plain([(k, v, l) for k, v, l in rows])
    links, all_links = sum(r[1] for r in got), sum(r[1] for r in want)
    assert links >= 0.98 * all_links
    for g, w in zip(got, want):
        assert g[0] == w[0] and g[1] <= w[1] and g[2] >= w[2]
    tight = {r[0]: r for r in want if 1000 <= r[0] < 2000}
    assert {r[0]: r for r in got if 1000 <= r[0] < 2000} == tight
    assert found(spark, []) == []


def test_pairs_at_the_threshold_are_found(spark):
    rng = np.random.default_rng(2)
    rows = []
    for i in range(400):
        a, b = rng.normal(size=(2, 32))
        a /= np.linalg.norm(a)
        b -= (a @ b) * a
        b /= np.linalg.norm(b)
        rows += [(2 * i, a.tolist(), 0), (2 * i + 1, (0.9301 * a + np.sqrt(1 - 0.9301**2) * b).tolist(), 0)]
    got = found(spark, rows)
    assert sum(r[1] for r in got) >= 0.95 * 800
    assert all(r[1] <= 1 for r in got)


def test_tables_follow_the_number_of_rows():
    few, many = lattice.tables_for(1_000), lattice.tables_for(10**9)
    assert many[0] > few[0] and many[2] < 200
