import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tablewise.llm import passages, windows


def plain(docs, window=20):
    """docs: {key: text}, keys in order; a window goes if its words start earlier too."""
    seen, out = set(), {}
    for key in sorted(docs):
        words = (docs[key] or "").encode().split()
        gone = set()
        for i in range(len(words) - window + 1):
            content = tuple(words[i : i + window])
            if content in seen:
                gone.update(range(i, i + window))
            seen.add(content)
        out[key] = (len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode())
    return out


def test_later_passages_go(make_docs, spark, data_dir):
    rng = random.Random(2)
    word = lambda: f"w{rng.randrange(4000)}"
    shared = [" ".join(word() for _ in range(n)) for n in (19, 20, 21, 60, 200)]
    texts = [None, "", "a " * 100, "a b c " * 60, " ".join(shared), "a " * 21]
    for i in range(120):
        texts.append("  ".join([*(word() for _ in range(rng.randrange(60))), rng.choice(shared), *(word() for _ in range(30))]))
    texts += [texts[9]] * 5 + [shared[3] + "\n" + shared[3]]
    docs = make_docs(list(enumerate(texts))).unionByName(
        spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").selectExpr("doc_id + 1000 as doc_id", "text", "lang", "source", "n_chars")
    )
    want = plain({r.doc_id: r.text for r in docs.collect()})
    got = {r.doc_id: tuple(r)[1:] for r in passages.without_later_passages(docs.repartition(7)).collect()}
    assert got == want
    assert sum(x[1] for x in want.values()) > 1000


def test_repeated_rows_are_one_document(make_docs):
    text = " ".join(f"v{i}" for i in range(50))
    docs = make_docs([(1, text), (1, text), (2, text), (None, text), (None, None)])
    got = Counter((r.doc_id, r.n_removed) for r in passages.without_later_passages(docs).collect())
    assert got == {(1, 0): 2, (2, 50): 1, (None, 50): 1, (None, 0): 1}
    assert passages.without_later_passages(make_docs([])).count() == 0


def test_a_row_repeated_in_another_partition_keeps_its_passage(make_docs):
    text = " ".join(f"v{i}" for i in range(50))
    docs = make_docs([(1, text), (2, text)]).coalesce(1).unionAll(make_docs([(1, text)]).repartition(2))
    got = Counter((r.doc_id, r.n_removed) for r in passages.without_later_passages(docs).collect())
    assert got == {(1, 0): 2, (2, 50): 1}


def test_documents_without_id_keep_apart(make_docs):
    shared = " ".join(f"v{i}" for i in range(60))
    # The hashes of the last two texts agree in their lower 32 bits.
    docs = make_docs([(1, shared), (None, f"{shared} 24883"), (None, "short 29518")])
    got = sorted((r.n_words, r.kept) for r in passages.without_later_passages(docs).collect())
    assert got == [(2, "short 29518"), (60, shared), (61, "24883")]


@pytest.mark.parametrize("window,group,avoided", [(20, 4, 0), (50, 8, 0), (20, 4, 40)])
def test_runs_cover_all_windows_and_equal_windows_share_a_minimiser(window, group, avoided):
    rng = np.random.default_rng(1)
    hashes = rng.integers(0, 2**63, 9, np.uint64)[rng.integers(0, 9, 3000)]
    hashes = np.concatenate([hashes, hashes[100:400], hashes[:150]])
    common = np.unique(windows.group_hashes(hashes, group) >> np.uint64(windows.POSITION_BITS))[:avoided]
    first, count, key, gram = windows.runs_of(hashes, window, group, common)
    assert first[0] == 0 and (first[1:] == (first + count)[:-1]).all() and count.sum() == len(hashes) - window + 1
    assert (gram >= count - 1).all() and (gram <= window - group).all()
    by_content = {}
    for k, value in enumerate(np.repeat(key, count).tolist()):
        assert by_content.setdefault(hashes[k : k + window].tobytes(), value) == value


def test_buckets_stay_level_beside_a_common_passage(make_docs, monkeypatch):
    rng = random.Random(5)
    words = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    notice = words(60)
    texts = {i: f"{words(30)} {notice} {words(30)}" if i % 3 else words(90) for i in range(4000)}
    monkeypatch.setattr(windows, "BUCKET_BYTES", 1 << 16)
    monkeypatch.setattr(windows, "LOOKED_AT", 4)

    def largest_bucket(n):
        """Bytes of the strings that meet in one bucket."""
        docs = make_docs(list(texts.items())[:n]).repartition(4)
        held = Counter()
        for row in windows.pack_runs(docs, passages.word_tokens, 20, 4).toArrow().to_batches(max_chunksize=1):
            held[row["bucket"][0].as_py()] += sum(map(len, windows.unpack_runs(pa.table(row))[1]))
        return max(held.values())

    small, large = largest_bucket(1000), largest_bucket(4000)
    assert large < 1.5 * small
    monkeypatch.setattr(windows, "MOST_COMMON", 0)
    assert largest_bucket(4000) > 1.5 * large

    monkeypatch.setattr(windows, "MOST_COMMON", 1000)
    docs = make_docs(list(texts.items())).repartition(4)
    assert {r.doc_id: tuple(r)[1:] for r in passages.without_later_passages(docs).collect()} == plain(texts)
