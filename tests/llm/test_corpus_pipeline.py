"""The whole pipeline on a small corpus with awkward columns and rows."""

from collections import defaultdict

import corpus_pipeline

WORDS = "river stone window garden winter letter market bridge silver forest candle harbour mirror saddle thunder".split()


def test_documents_become_packed_sequences(spark, make_docs, tmp_path):
    prose = lambda k: "\n".join(" ".join(WORDS[(k * j + i * i) % 15] + str((k * 31 + i * j) % 97) for i in range(12)) for j in range(1, 5))
    rows = [(k, prose(k), f"host{k % 3}") for k in range(40)]
    rows += [(100, prose(1), "host1"), (101, prose(2) + " more", "host2"), (102, "short", "host1"), (103, None, None), (104, "", "host1")]
    rows += [(105, (prose(3) + "\n") * 400, "host0"), (0, prose(0), "host0"), (None, prose(77), None)]
    named = ["doc_order", "doc_sig", "_order", "key", "gone", "doc", "size", "target", "piece", "length", "line", "pos"]
    docs = make_docs(rows).selectExpr("*", *[f"cast(doc_id as string) as {n}" for n in named])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in pieces}
    assert len(kept) >= 30 and not kept & {102, 103, 104}
    # Copies lose all their lines; of the documents that are then empty, one stays.
    assert len(kept & {100, 101, 105}) <= 1
    ends = defaultdict(int)
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 2048

    kept_columns = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept_columns = stage(spark, kept_columns, str(tmp_path))
        assert kept_columns.columns == docs.columns


def test_empty_table(spark, make_docs, tmp_path):
    make_docs([]).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
