import random

from tablewise.llm import line_dedup


def plain(docs):
    """docs: {id: text}; a line goes if any earlier line shares four fifths of the words of both."""
    earlier, out = [], {}
    for key in sorted(docs):
        left = []
        for line in (docs[key] or "").split("\n"):
            words = frozenset(line.encode().split())
            if not words:
                left.append(line)
                continue
            if not any(5 * len(words & x) >= 4 * len(words | x) for x in earlier):
                left.append(line)
            earlier.append(words)
        out[key] = None if docs[key] is None else "\n".join(left)
    return out


def test_later_matches_go(make_docs, spark, data_dir):
    rng = random.Random(6)
    texts = [None, "", "\n\n", "a\na\n\nb", "one two three four\none two three four five\nfive four three two one", "x " * 50]
    base = [f"w{i}" for i in range(400)]
    lines = [rng.sample(base, rng.randrange(1, 40)) for _ in range(60)]
    for _ in range(150):
        some = []
        for words in rng.sample(lines, 3):
            words = [w if rng.random() > 0.08 else rng.choice(base) for w in words]
            some.append("  ".join(words))
        texts.append("\n".join(some))
    docs = make_docs(list(enumerate(texts))).unionByName(
        spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").selectExpr("doc_id + 1000 as doc_id", "text", "lang", "source", "n_chars")
    )
    want = plain({r.doc_id: r.text for r in docs.collect()})
    cleaned = line_dedup.cleaned_documents(docs.repartition(4))
    assert cleaned.columns == docs.columns
    assert {r.doc_id: r.text for r in cleaned.collect()} == want


def test_odd_rows(make_docs):
    docs = make_docs([(1, "same line\nother"), (1, "same line\nother"), (None, "same line\nnew"), (None, None)])
    got = sorted((str(r.doc.doc_id), r.n_lines, r.n_removed, r.doc.text) for r in line_dedup.without_repeated_lines(docs).collect() if r.doc.text is not None)
    assert got == [("1", 2, 0, "same line\nother")] * 2 + [("None", 2, 1, "new")]
    assert line_dedup.cleaned_documents(make_docs([])).count() == 0


def test_documents_without_id_keep_apart(make_docs):
    # The hashes of the last two texts agree in 32 bits once they are shortened by Spark's hash().
    docs = make_docs([(1, "one two three"), (None, "one two three\n9200"), (None, "four five six\nlast 143611")])
    got = sorted(r.text for r in line_dedup.cleaned_documents(docs).collect())
    assert got == ["9200", "four five six\nlast 143611", "one two three"]


def test_lines_around_the_second_bitmap(make_docs):
    rng = random.Random(3)
    base = [f"w{i}" for i in range(900)]
    line = rng.sample(base, line_dedup.LONG_LINE + 4)
    texts = []
    for i in range(120):
        words = [w if rng.random() > 0.12 else rng.choice(base) for w in line]
        texts.append(" ".join(words[: rng.randrange(line_dedup.LONG_LINE - 12, len(words) + 1)]))
    rows = list(enumerate(texts))
    assert {r.doc_id: r.text for r in line_dedup.cleaned_documents(make_docs(rows)).collect()} == plain(dict(rows))


def test_marked_lines_are_stored_before_they_are_compared(make_docs, monkeypatch):
    # Else the shuffled rows of the marking join stay on disk beside those of the comparison.
    joins, places = [], line_dedup._places

    def spy(met):
        joins.append(met._jdf.queryExecution().optimizedPlan().toString().count("Join "))
        return places(met)

    monkeypatch.setattr(line_dedup, "_places", spy)
    line_dedup.cleaned_documents(make_docs([(1, "one two three"), (2, "one two three\nfour")])).collect()
    assert joins == [0, 1]
