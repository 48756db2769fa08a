from collections import defaultdict

import pytest

from tablewise.llm import mixing


def targets(sizes):
    """Plain water filling: cap sources at twice their size, share the rest by weight."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    left, open_ = 1.5 * sum(sizes.values()), set(order)
    out = {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if level * weight[s] > 2 * sizes[s]}
        if not over:
            return out | {s: level * weight[s] for s in open_}
        for s in over:
            out[s] = 2 * sizes[s]
            left -= out[s]
        open_ -= over
    return out


def test_mix_meets_targets_and_reruns_agree(odd_docs, make_docs):
    extra = make_docs([(10**6 + i, "w " * (i % 40), None if i % 2 else "solo") for i in range(300)])
    docs = odd_docs.unionByName(extra)
    rows = mixing.mix_report(docs).collect()
    assert len(rows) == docs.count()
    sizes, taken, largest, want = defaultdict(int), defaultdict(int), defaultdict(int), {}
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        largest[r.source] = max(largest[r.source], r.size)
        want[r.source] = r.target
        assert r.taken in (0, r.size, 2 * r.size)
    assert want == pytest.approx(targets(sizes))
    for s in sizes:
        assert abs(taken[s] - want[s]) <= max(1, largest[s]), s
    again = mixing.mix_report(docs.repartition(3)).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))


def test_documents_repeat_as_counted(make_docs):
    docs = make_docs([(i, "a b c " * (i + 1), "s" if i % 2 else "t") for i in range(40)] + [(7, None), (7, None)])
    counts = {r.doc_id: r.copies for r in mixing.mix_report(docs).where("size > 0").collect()}
    got = mixing.mixed_documents(docs)
    assert got.columns == docs.columns
    for r in got.where("text is not null").groupBy("doc_id").count().collect():
        assert counts[r.doc_id] == r["count"]
    assert mixing.mixed_documents(make_docs([])).count() == 0
