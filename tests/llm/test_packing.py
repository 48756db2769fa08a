import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from tablewise.llm import packing

FOLDER = os.environ["TOKENIZER_DIR"]


def check_plan(lengths, most):
    made = packing.plan(lengths, most)
    used = Counter()
    for members, n in made:
        assert sum(members) <= most and n > 0
        for x in members:
            used[x] += n
    assert used == Counter({k: v for k, v in lengths.items() if v})
    return sum(n for _, n in made)


def test_plans_place_every_piece_once():
    rng = random.Random(1)
    for most in (1, 7, 50, 300):
        for _ in range(60):
            lengths = {k: rng.choice((0, 1, 2, 9, 500)) for k in range(1, most + 1) if rng.random() < 0.4}
            n = check_plan(lengths, most)
            assert n >= -(-sum(k * v for k, v in lengths.items()) // most)
    assert check_plan({10: 7, 5: 2, 3: 3, 2: 3, 1: 4}, 10) == 7 + 1 + 2  # 10s; 5+5; 3+3+3+1; 2+2+2+1+1+1 is 9
    assert check_plan({2047: 10**9, 1: 10**9}, 2048) == 10**9
    assert check_plan({1100: 5}, 2048) == 5


def test_pieces_hold_the_tokenizer_ids_and_fill_sequences(spark, data_dir, make_docs):
    # The special string and the long text are made up for this test.
    odd = make_docs([(10**9, None), (10**9, "x <|endoftext|> y"), (10**9, "x <|endoftext|> y"), (None, "word 12 é中😀 " * 4000), (5, " \n\n  \t")])
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").unionByName(odd)
    tokenizer = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    want = Counter()
    for r in docs.collect():
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0]
        at, k = 0, len(ids) % 2048 or 2048
        piece = 0
        while at < len(ids):
            part = np.array(ids[at : at + k], "<u4")
            want[r.doc_id, piece, at, len(part), zlib.crc32(part.tobytes())] += 1
            at, k, piece = at + k, 2048, piece + 1
    got = packing.packed_documents(docs, f"{FOLDER}/{packing.RANKS}").collect()
    assert Counter(tuple(r)[:5] for r in got) == want
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048
    total = sum(r.length for r in got)
    assert len(sequences) <= -(-total // 2048) + 2
    assert packing.packed_documents(make_docs([]), f"{FOLDER}/{packing.RANKS}").count() == 0


def test_a_text_with_a_very_long_blank_is_packed(make_docs):
    text = "some words" + " " * 1_000_100 + "and more"  # made up for this test
    ids = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json").encode(text, add_special_tokens=False).ids
    got = packing.pieces(make_docs([(1, text)]), f"{FOLDER}/{packing.RANKS}", 10**7).collect()
    assert [(r.length, r.ids_crc32) for r in got] == [(len(ids) + 1, zlib.crc32(np.array([*ids, 0], "<u4").tobytes()))]
