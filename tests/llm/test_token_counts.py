import os
import random

import pytest
import sentencepiece

from tablewise.llm import token_counts as tc

FILE = f"{os.environ['TOKENIZER_DIR']}/{tc.MODEL}"


@pytest.fixture(scope="module")
def model():
    return sentencepiece.SentencePieceProcessor(model_file=FILE)


def odd_texts():
    rng = random.Random(5)
    letters = "aab theinrst  ▁\n\t.,é中😀ß0123<s>"
    texts = ["", " ", "  ", "▁", "a", " a", "a ", "\n", "<s> </s> <unk> <0x0A>", "é" * 300, "x" * 5000, "\x00", "ab" * 900]
    return texts + ["".join(rng.choices(letters, k=rng.randrange(1, 90))) for _ in range(1500)]


def test_transducer_counts_like_the_tokenizer(model):
    counts = tc.chunk_counts(FILE)
    for text in odd_texts():
        assert counts.of_text(text) == len(model.encode(text)), repr(text)


def test_states_stay_few_on_unbroken_text():
    counts = tc.chunk_counts(FILE)
    counts.transducer.count("ab" * 1000)
    before = len(counts.transducer.states)
    counts.transducer.count("ab" * 50_000)
    assert len(counts.transducer.states) == before


def test_states_are_bounded_inside_a_long_chunk(model, monkeypatch):
    monkeypatch.setattr(tc, "MOST_STATES", 500)
    monkeypatch.setattr(tc, "STRETCH", 64)
    transducer = tc.TokenTransducer(tc.chunk_counts(FILE).transducer.scores)
    text = "".join(random.Random(7).choices("abcdefghijklmnopqrstuvwxyz0123456789", k=20_000))
    assert transducer.count(tc.BLANK + text) == len(model.encode(text))
    assert len(transducer.states) <= 500 + 2 * 64


def test_all_documents(data_dir, spark, model, make_docs):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").unionByName(
        make_docs([(10**9, None), (10**9, "twice"), (10**9, "twice"), (None, "word " * 5000)])
    )
    want = [(r.doc_id, len((r.text or "").encode()), n := len(model.encode(r.text or "")), n > 4096) for r in docs.collect()]
    key = lambda r: (r[0] is None, *map(str, r))
    assert sorted(map(tuple, tc.token_counts(docs, FILE).collect()), key=key) == sorted(want, key=key)
    assert tc.token_counts(make_docs([]), FILE).count() == 0
