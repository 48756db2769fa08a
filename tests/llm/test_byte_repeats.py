import random
from collections import Counter

import numpy as np

from tablewise.llm import byte_repeats, windows


def plain(docs, window=200):
    texts = {k: (t or "").encode() for k, t in docs.items()}
    seen = Counter(t[i : i + window] for t in texts.values() for i in range(len(t) - window + 1))
    out = {}
    for k, t in texts.items():
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - window + 1):
            if seen[t[i : i + window]] > 1:
                gone[i : i + window] = True
        spans = int(np.count_nonzero(gone[:-1] & ~gone[1:]))
        out[k] = (len(t), int(gone.sum()), spans, bytes(b for b, g in zip(t, gone) if not g))
    return out


def test_transform_orders_all_suffixes():
    rng = random.Random(4)
    texts = [bytes(rng.choices(b"ab\x00\xc3", k=rng.randrange(30))) for _ in range(40)]
    suffixes = sorted(
        ([c + 1 for c in t[k:]] + [0, i], t[k - 1] + 1 if k else 0)
        for i, t in enumerate(texts)
        for k in range(len(t) + 1)
    )
    assert byte_repeats.transform_of(texts).tolist() == [before for _, before in suffixes]


def test_repeated_bytes_go(make_docs, spark, data_dir):
    rng = random.Random(2)
    some = lambda n: "".join(rng.choices("abcdefgh é中\n", k=n))
    shared = [some(n) for n in (190, 199, 200, 201, 380, 900)]
    texts = [None, "", "a" * 199, "b" * 200, "c" * 201, "xyz" * 150, some(3000)]
    for _ in range(80):
        texts.append(some(rng.randrange(300)) + rng.choice(shared) + some(rng.randrange(200)))
    texts += [texts[9]] * 4 + [shared[4] + "|" + shared[4], texts[6][:1500] + "!" + texts[6][1500:]]
    docs = make_docs(list(enumerate(texts))).unionByName(
        spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").selectExpr("doc_id + 1000 as doc_id", "text", "lang", "source", "n_chars")
    )
    want = plain({r.doc_id: r.text for r in docs.collect()})
    got = {r.doc_id: (*tuple(r)[1:4], bytes(r.kept)) for r in byte_repeats.without_repeats(docs.repartition(5)).collect()}
    assert got == want
    assert sum(x[1] for x in want.values()) > 10_000


def test_repeated_rows_are_one_document(make_docs):
    text = "".join(random.Random(1).choices("abcdefgh ", k=500))
    docs = make_docs([(1, text), (1, text), (None, None)])
    assert {r.n_removed for r in byte_repeats.without_repeats(docs).collect()} == {0}
    docs = make_docs([(1, text), (1, text), (None, text)])
    assert {r.n_removed for r in byte_repeats.without_repeats(docs).collect()} == {500}
    assert byte_repeats.without_repeats(make_docs([])).count() == 0


def test_documents_without_id_keep_apart(make_docs):
    shared = " ".join(f"v{i}" for i in range(60))
    # The hashes of the last two texts agree in their lower 32 bits.
    docs = make_docs([(1, shared), (None, f"{shared} 24883"), (None, "short 29518")])
    got = sorted((r.n_bytes, r.n_removed) for r in byte_repeats.without_repeats(docs).collect())
    assert got == [(11, 0), (len(shared), len(shared)), (len(shared) + 6, len(shared))]


def test_common_groups_change_no_result(make_docs, monkeypatch):
    rng = random.Random(6)
    some = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    notice = some(400)
    texts = {i: some(150) + (notice if i % 3 else some(100)) + some(150) for i in range(300)}
    monkeypatch.setattr(windows, "BUCKET_BYTES", 1 << 14)
    monkeypatch.setattr(windows, "LOOKED_AT", 1)
    docs = make_docs(list(texts.items())).repartition(4)
    assert len(windows.common_groups(docs, byte_repeats.byte_tokens, 32, 64, 1)) >= 400 - 31
    got = {r.doc_id: (*tuple(r)[1:4], bytes(r.kept)) for r in byte_repeats.without_repeats(docs).collect()}
    assert got == plain(texts)
