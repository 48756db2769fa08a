"""Pack tokenized documents into as few fixed-length sequences as possible.

Pieces are interchangeable when they are equally long, so the packing is planned
on the number of pieces of each length, at most one number per token of a
sequence.  Going down from the longest length, the gap each leaves is looked up
among the lengths, pair sums and triple sums still available, and combinations
that fill it exactly are used up as often as the counts allow.  What is left is
placed best-fit, longest first.  Pieces then find their place by their rank
among the pieces of their length.

Defined cases: a null text is an empty one and packs as its end token alone;
repeated rows are packed each; an empty table gives an empty result; only
``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablewise.llm.common import staged

SEQUENCE_TOKENS = 2048
END_ID = 0
RANKS = "byte_bpe_50k.tiktoken"
#: Splits a text into the parts inside which this vocabulary merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
#: tiktoken's pattern search gives up on runs of about a million white-space characters.
LONG_BLANK = 500_000
#: Pieces numbered by one task.
NUMBERED = 20_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


@lru_cache(maxsize=2)
def _encoding(ranks_file: str) -> tiktoken.Encoding:
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)


@lru_cache(maxsize=2)
def _tokenizer(ranks_file: str) -> Tokenizer:
    """The same vocabulary from the JSON file beside the ranks: slower, for texts of any shape."""
    return Tokenizer.from_file(str(Path(ranks_file).with_suffix(".json")))


def token_ids(text: str, ranks_file: str) -> np.ndarray:
    """The ids of a text."""
    if len(text) > LONG_BLANK and any(b - a > LONG_BLANK for a, b in (m.span() for m in re.finditer(r"\s+", text))):
        return np.array(_tokenizer(ranks_file).encode(text, add_special_tokens=False).ids, "<u4")
    return _encoding(ranks_file).encode_to_numpy(text, allowed_special="all")


def pieces(docs: DataFrame, ranks_file: str, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """Each document's ids with the end id, cut into pieces of ``most`` tokens; the first may be shorter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(token_ids(text.as_py() or "", ranks_file), END_ID).astype("<u4")
                cuts = [0, *range(len(ids) % most or most, len(ids) + 1, most)]
                rows += [
                    (doc, i, a, b - a, zlib.crc32(ids[a:b].tobytes()))
                    for i, (a, b) in enumerate(zip(cuts, cuts[1:]))
                ]
            yield pa.RecordBatch.from_pylist(
                [dict(zip(names, r)) for r in rows], schema=schema
            )

    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    schema = pa.schema(list(zip(names, [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()])))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, PIECES)


def _filling(counts: np.ndarray, gap: int) -> tuple[int, ...] | None:
    """The most plentiful one, two or three lengths that add up to ``gap``."""

    def pair(total: int, limit: int) -> tuple[int, int, int]:
        """(how often, a, b) for the best a + b = total with b <= a <= limit."""
        a = np.arange((total + 1) // 2, min(total - 1, limit) + 1)
        if not len(a):
            return 0, 0, 0
        often = np.where(2 * a == total, counts[a] // 2, np.minimum(counts[a], counts[total - a]))
        k = int(often.argmax())
        return int(often[k]), int(a[k]), total - int(a[k])

    if counts[gap]:
        return (gap,)
    often, *two = pair(gap, gap)
    if often:
        return tuple(two)
    for a in np.flatnonzero(counts[: gap - 1])[::-1].tolist():
        if 3 * a < gap:
            break
        counts[a] -= 1
        often, *two = pair(gap - a, a)
        counts[a] += 1
        if often:
            return (a, *two)
    return None


def plan(lengths: dict[int, int], most: int = SEQUENCE_TOKENS) -> list[tuple[tuple[int, ...], int]]:
    """Lengths that share a sequence, and how many sequences are filled that way."""
    counts = np.zeros(most + 1, np.int64)
    for length, n in lengths.items():
        counts[length] = n
    made: list[tuple[tuple[int, ...], int]] = []
    for length in range(most, 0, -1):
        while counts[length]:
            if length == most:
                members: tuple[int, ...] = (length,)
            else:
                counts[length] -= 1
                rest = _filling(counts, most - length)
                counts[length] += 1
                if rest is None:
                    break
                members = (length, *rest)
            need = Counter(members)
            n = min(int(counts[x]) // k for x, k in need.items())
            for x, k in need.items():
                counts[x] -= n * k
            made.append((members, n))
    return made + _best_fit(counts, most)


def _best_fit(counts: np.ndarray, most: int) -> list[tuple[tuple[int, ...], int]]:
    """Place what is left, longest first, each in the fullest sequence with room."""
    open_: dict[int, Counter] = defaultdict(Counter)  # by gap: sequences with the same members
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            gap = next((g for g in range(length, most) if open_[g]), most)
            members, sequences = open_[gap].popitem() if gap < most else ((), left)
            # The same sequence stays the fullest with room until another piece no longer fits.
            each = min(gap // length, left)
            n = min(sequences, left // each)
            open_[gap - each * length][members + (length,) * each] += n
            if gap < most and sequences > n:
                open_[gap][members] += sequences - n
            left -= n * each
    return [(m, n) for same in open_.values() for m, n in same.items()]


def pack(parts: DataFrame, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """``parts`` with ``sequence_id`` and ``offset``; its rows need a ``length`` of 1 to ``most``."""
    spark = parts.sparkSession
    lengths = {r["length"]: r["count"] for r in parts.groupBy("length").count().collect()}
    places: dict[int, list[tuple[int, int, int, int]]] = defaultdict(list)
    used: Counter = Counter()
    sequence = 0
    for members, n in plan(lengths, most):
        offset = 0
        for length in members:
            places[length].append((used[length], used[length] + n, sequence, offset))
            used[length] += n
            offset += length
        sequence += n
    table = spark.createDataFrame(
        [(k, -(-lengths[k] // NUMBERED), v) for k, v in places.items()],
        "of_length long, shares long, places array<struct<first:long,until:long,sequence:long,offset:int>>",
    )
    # One row per length, so at most ``most`` rows, each with the few ranges of its length.
    shared = parts.join(F.broadcast(table.select("of_length", "shares")), F.col("length") == F.col("of_length")).select(
        parts["*"], F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), "shares").alias("share")
    )
    before = Window.partitionBy("length_").orderBy("share_").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        shared.groupBy(F.col("length").alias("length_"), F.col("share").alias("share_"))
        .agg(F.count("*").alias("n"))
        .select("length_", "share_", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shift"))
    )
    inside = Window.partitionBy("length", "share").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (
        shared.withColumn("rank", F.row_number().over(inside) - 1)
        .join(shifts, (F.col("length") == F.col("length_")) & (F.col("share") == F.col("share_")))
        .withColumn("rank", F.col("rank") + F.col("shift"))
    )
    place = F.get(
        F.filter("places", lambda p: (p["first"] <= F.col("rank")) & (F.col("rank") < p["until"])), F.lit(0)
    )
    return (
        ranked.join(F.broadcast(table.select("of_length", "places")), F.col("length") == F.col("of_length"))
        .withColumn("place", place)
        .select(
            *[ranked[c] for c in parts.columns],
            (F.col("place.sequence") + F.col("rank") - F.col("place.first")).alias("sequence_id"),
            F.col("place.offset").cast("long").alias("offset"),
        )
    )


def packed_documents(docs: DataFrame, ranks_file: str, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """Where each piece of each document lies: one row per piece."""
    return pack(staged(pieces(docs, ranks_file, most)), most)


def packed_documents_job(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Pack all documents of a source folder; ``tokenizers`` is the folder of vocabulary files."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return packed_documents(spark.read.parquet(f"{source}/documents.parquet"), f"{folder}/{RANKS}")
