"""Remove every byte of passages that occur more than once, by suffix order.

A window of bytes that starts anywhere else too goes, with all bytes it covers.
Runs of windows meet in buckets by their minimiser (see ``windows``), so equal
windows are always in one bucket.  There, the distinct runs that share a
minimiser with another form a collection whose suffixes are sorted column by
column: each round puts one more symbol in front of every text, finds the new
suffixes' places from the Burrows-Wheeler transform built so far, and inserts
their preceding symbols there.  Neighbours in the final order whose common
prefix is at least a window long are repeats.

Long texts only ever enter as runs, so the number of rounds is bounded by twice
the window, and collections are cut so that a transform stays small.

Defined cases: a null text is an empty one; matches never cross texts; rows with
equal id and text are one document; an empty table gives an empty result; only
``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tablewise.llm import windows
from tablewise.llm.common import staged
from tablewise.llm.windows import Tokens

WINDOW_BYTES = 200
GROUP_BYTES = 32
#: Texts sorted together; those that share a minimiser always are.
COLLECTION = 400

#: A hash for each byte value.
BYTE_HASHES = (np.arange(1, 257, dtype=np.uint64) * windows.MIX) ^ (
    np.arange(1, 257, dtype=np.uint64) * windows.MIX >> np.uint64(29)
)


def byte_tokens(text: bytes) -> Tokens:
    place = np.arange(len(text) + 1)
    return Tokens(text, place[:-1], place[1:], BYTE_HASHES[np.frombuffer(text, np.uint8)])


def _places(transform: np.ndarray, texts: int, rows: np.ndarray) -> np.ndarray:
    """For each of ``rows``, the row of the suffix that its symbol starts (texts' ends come first)."""
    order = np.argsort(transform, kind="stable")
    place = np.empty(len(order), np.int32)
    place[order] = np.arange(len(order), dtype=np.int32)
    return place[rows].astype(np.int64) + (texts - np.count_nonzero(transform == 0))


def transform_of(texts: list[bytes]) -> np.ndarray:
    """The collection's Burrows-Wheeler transform; symbols are bytes plus one, 0 before a whole text."""
    size = np.fromiter(map(len, texts), np.int64, len(texts))
    data = np.frombuffer(b"".join(texts), np.uint8) + np.uint8(1)  # no UTF-8 byte is 255
    end = np.cumsum(size)
    row, live = np.arange(len(texts)), np.arange(len(texts))
    transform = np.where(size > 0, data[np.maximum(end - 1, 0)], 0).astype(np.uint8)
    column = 0
    while True:
        more = size[live] > column
        live, row = live[more], row[more]
        if not len(live):
            return transform
        column += 1
        new = _places(transform, len(texts), row)
        before = np.where(
            size[live] > column, data[np.maximum(end[live] - column - 1, 0)], 0
        ).astype(np.uint8)
        grown = np.empty(len(transform) + len(new), np.uint8)
        old = np.ones(len(grown), bool)
        old[new] = False
        grown[old], grown[new] = transform, before
        transform, row = grown, new


def repeated_windows(texts: list[bytes], window: int) -> np.ndarray:
    """For the windows of all texts in turn, whether another window is equal."""
    size = np.fromiter(map(len, texts), np.int64, len(texts))
    data = np.frombuffer(b"".join(texts) + bytes(8), np.uint8)
    end = np.cumsum(size)
    transform = transform_of(texts)
    place = _places(transform, len(texts), np.arange(len(transform)))
    start = np.full(len(place), -1)  # by row of the suffix order; -1 if shorter than a window
    row, live = np.arange(len(texts)), np.arange(len(texts))
    for column in range(1, int(size.max()) + 1):
        more = size[live] >= column
        live, row = live[more], place[row[more]]
        if column >= window:
            start[row] = end[live] - column
    eight = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    a, b = start[:-1], start[1:]
    pairs = np.flatnonzero((a >= 0) & (b >= 0))
    for k in (*range(0, window - 7, 8), max(0, window - 8)):
        pairs = pairs[eight[a[pairs] + k] == eight[b[pairs] + k]]
    same = np.zeros(len(data), bool)
    same[a[pairs]] = same[b[pairs]] = True
    count = size - window + 1
    inside = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return same[np.repeat(end - size, count) + inside]


def _matchable(
    texts: list[bytes], group: np.ndarray, gram: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """First and last-but-one window of each text that another text can equal; equal ends if none.

    A window reaches at least half its remaining length to one side of the
    minimiser, so texts with an equal window agree on that much left or right.
    Where they agree on one side only, the windows that lean to it are left.
    """
    half = (window - GROUP_BYTES) // 2
    shared = np.zeros((2, len(texts)), bool)
    for side, shift in enumerate((-half, GROUP_BYTES)):
        met: dict[tuple[int, bytes], int] = {}
        for i, (text, g, at) in enumerate(zip(texts, group.tolist(), (gram + shift).tolist())):
            if at >= 0 and len(near := text[at : at + half]) == half:
                j = met.setdefault((g, near), i)
                if j != i:
                    shared[side, i] = shared[side, j] = True
    left, right = shared
    count = np.fromiter(map(len, texts), np.int64, len(texts)) - window + 1
    first = np.where(left, 0, np.maximum(0, gram - half))
    last = np.where(right, count, np.minimum(count, gram - half + 1))
    return first, np.where(left | right, np.maximum(first, last), first)


def _repeats(rows: pa.Table, window: int) -> pa.Table:
    """Spans of the windows in one bucket that start anywhere else too."""
    records, strings, bare = windows.unpack_runs(rows)
    number: dict[bytes, int] = {}
    text_of = np.fromiter((number.setdefault(s, len(number)) for s in strings), np.int64, len(strings))
    texts = list(number)
    place = np.lexsort((records["start"], records["sig"], records["order"], text_of))
    records, text_of = records[place], text_of[place]
    # A repeated row sends its runs twice; they are one.
    fresh = np.ones(len(records), bool)
    fresh[1:] = (text_of[1:] != text_of[:-1]) | (records[1:] != records[:-1])
    many = records["many"].astype(bool)
    if len(records):
        differs = records[["order", "sig", "start"]]
        other = np.zeros(len(records), bool)
        other[1:] = (text_of[1:] == text_of[:-1]) & (differs[1:] != differs[:-1])
        many |= other
    often = np.bincount(text_of, many, len(texts)) > 0
    records, text_of = records[fresh], text_of[fresh]
    out = [bare, records[often[text_of]]]

    key, gram = np.zeros(len(texts), np.uint32), np.zeros(len(texts), np.int64)
    key[text_of], gram[text_of] = records["key"], records["gram"]
    _, group, size = np.unique(key, return_inverse=True, return_counts=True)
    order = np.argsort(group, kind="stable")
    order = order[size[group[order]] > 1]
    first, last = _matchable([texts[i] for i in order.tolist()], group[order], gram[order], window)
    some = last > first
    order, first, last = order[some], first[some], last[some]
    once = np.flatnonzero(~often[text_of])
    record_of = np.full(len(texts), -1)
    record_of[text_of[once]] = once
    edges = np.flatnonzero(np.diff(group[order], append=-1)) + 1
    at = 0
    while at < len(order):
        stop = int(edges[min(np.searchsorted(edges, at + COLLECTION), len(edges) - 1)])
        members = order[at:stop]
        cut = [texts[i][a : b + window - 1] for i, a, b in zip(members.tolist(), first[at:stop], last[at:stop])]
        marks = repeated_windows(cut, window)
        mine = record_of[members]
        parts = records[mine]
        parts["start"] += first[at:stop]
        parts["windows"] = last[at:stop] - first[at:stop]
        marks = marks[np.repeat(mine >= 0, parts["windows"])]
        out.append(windows.marked_spans(parts[mine >= 0], marks))
        at = stop
    return windows.spans_table(np.concatenate(out))


def repeats(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """Spans of windows that start anywhere else too, by document key."""
    packed = windows.pack_runs(docs, byte_tokens, window, GROUP_BYTES)
    return packed.groupBy("bucket").applyInArrow(lambda t: _repeats(t, window), windows.SPANS)


def without_repeats(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` (the bytes left) for every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1).cast(pa.binary()), batch.column(2)):
                text = text.as_py() or b""
                gone = windows.covered(spans, len(text), window)
                begun = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + bool(len(gone) and gone[0])
                left = np.frombuffer(text, np.uint8)[~gone].tobytes() if begun else text
                rows.append((len(text), int(gone.sum()), begun, left))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)]
                + [pa.array([r[k] for r in rows], pa.int64()) for k in range(3)]
                + [pa.array([r[3] for r in rows], pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    spans = staged(repeats(docs, window))
    return windows.with_spans(docs, spans).mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def byte_repeat_report_job(spark: SparkSession, source: str) -> DataFrame:
    """What removing repeated bytes leaves of all documents of a source folder, as digests."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    return without_repeats(docs).selectExpr(
        "doc_id", "n_bytes", "n_removed", "n_spans", "sha2(kept, 256) as kept_sha256"
    )
