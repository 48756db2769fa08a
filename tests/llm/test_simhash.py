import random
import re

import xxhash

from tablewise.llm import simhash
from tablewise.llm.components import components


def plain_fingerprint(text):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def plain_components(nodes, near):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(nodes):
        for b in nodes[i + 1 :]:
            if near(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {n: find(n) for n in nodes}


def test_groups_match_all_pairs(make_docs, odd_docs):
    base = " ".join(f"w{i}" for i in range(300))
    rows = [(10**6 + i, base.replace(f"w{i * 7} ", "other ")) for i in range(40)]
    rows += [(5, None), (2 * 10**6, ""), (7, "Only three WORDS"), (8, "only three words"), (9, "É é")]
    docs = make_docs(rows).unionByName(odd_docs)
    texts = [(r.doc_id, plain_fingerprint(r.text)) for r in docs.collect()]
    root = plain_components(sorted({f for _, f in texts}), lambda a, b: (a ^ b).bit_count() <= 4)
    least = {}
    for i, f in texts:
        least[root[f]] = min(i, least.get(root[f], i))
    want = sorted((i, f"{f:016x}", least[root[f]]) for i, f in texts)
    assert sorted(map(tuple, simhash.near_duplicates(docs).collect())) == want
    assert len({x[2] for x in want}) < len({x[1] for x in want})


def test_one_document_of_each_group_stays(make_docs):
    docs = make_docs([(3, "same text here again"), (1, "Same text here again"), (1, "same text here again"), (2, "else entirely")])
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2]
    assert simhash.one_of_each_group(make_docs([])).count() == 0


def test_each_group_keeps_one_document_whatever_its_ids(make_docs):
    texts = ["red green blue white", "one two three four five", "north south east west"]
    rows = [(i, t) for i in (None, 7) for t in texts]
    rows += [(None, "no id at all here"), (None, "No id at all here"), (None, "no id at all here"), (None, None)]
    kept = [(r.doc_id, (r.text or "").lower()) for r in simhash.one_of_each_group(make_docs(rows).repartition(3)).collect()]
    assert sorted(kept, key=str) == sorted([*((7, t) for t in texts), (None, "no id at all here"), (None, "")], key=str)
    alone = [(r.doc_id, r.text) for r in simhash.one_of_each_group(make_docs([(None, t) for t in texts])).collect()]
    assert sorted(alone, key=str) == sorted([(None, t) for t in texts], key=str)


def test_links_find_all_near_fingerprints(spark):
    rng = random.Random(3)
    prints = {rng.getrandbits(64) for _ in range(150)}
    for f in list(prints)[:80]:
        g = f
        for bit in rng.sample(range(64), 4):
            g ^= 1 << bit
        prints.add(g)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    nodes = sorted(map(signed, prints))
    table = spark.createDataFrame([(x,) for x in nodes], "fp long")
    got = {n: n for n in nodes} | {r.node: r.root for r in components(simhash.links(table)).collect()}
    near = lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= 4
    assert got == plain_components(nodes, near)


def test_components_of_a_long_chain(spark):
    links = spark.range(200).selectExpr("id as a", "id + 1 as b").unionAll(spark.sql("select 900L, 901L"))
    got = {r.node: r.root for r in components(links).collect()}
    assert got == {i: 0 for i in range(201)} | {900: 900, 901: 900}


def test_columns_named_like_internal_ones_stay(make_docs):
    names = ["_order", "_sig", "doc_order", "doc_sig", "kept_order", "kept_sig", "fp", "root", "label", "doc"]
    docs = make_docs([(2, "one two three"), (1, "One two three"), (3, None)]).selectExpr("*", *[f"doc_id as {n}" for n in names])
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(tuple(r[n] for n in ["doc_id", *names]) for r in kept.collect()) == [(k,) * 11 for k in (1, 3)]
