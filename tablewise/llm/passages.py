"""Remove word passages that an earlier text already holds.

Every window of consecutive words that starts earlier too - in a document of
smaller id, or earlier in the same one - goes, with all the words it covers.
Windows meet in buckets by their minimiser (see ``windows``), where sorting them
by content and place counts them exactly and shows the first of each.

Defined cases: a null text has no words; null ids come after all others; rows
with equal id and text are one document and get the same result; equal ids with
different texts are ordered by a hash of the text; an empty table gives an empty
result; only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tablewise.llm import windows
from tablewise.llm.common import staged
from tablewise.llm.windows import Tokens

WINDOW_WORDS = 20
GROUP_WORDS = 4


#: Factor of a byte by its place in a word; longer words use them again.
FACTORS = np.cumprod(np.full(4096, windows.MIX))


def word_tokens(text: bytes) -> Tokens:
    """A text's words, hashed by the sum of their bytes times a factor for each place."""
    line = b" ".join(text.split())
    if not line:
        none = np.empty(0, np.int64)
        return Tokens(line, none, none, none.astype(np.uint64))
    data = np.frombuffer(line + b" ", np.uint8)
    last = np.flatnonzero(data == 32)
    first = np.concatenate(([0], last[:-1] + 1))
    place = np.arange(len(data)) - np.repeat(first, last - first + 1)
    hashes = np.add.reduceat(data * FACTORS[place % len(FACTORS)], first)
    return Tokens(line, first, last, hashes ^ hashes >> np.uint64(32))


def _later_windows(rows: pa.Table, window: int) -> pa.Table:
    """Spans of the windows in one bucket that start earlier elsewhere."""
    records, strings, bare = windows.unpack_runs(rows)
    place = np.lexsort((records["start"], records["sig"], records["order"]))
    spot = records[["order", "sig", "start"]]  # a repeated row may differ in the other fields
    first: dict[bytes, int] = {}
    again = []
    for i in place.tolist():
        j = first.setdefault(strings[i], i)
        if j != i and spot[i] != spot[j]:
            again.append(i)
    kept = np.fromiter(first.values(), np.int64, len(first))
    _, group, size = np.unique(records["key"][kept], return_inverse=True, return_counts=True)
    kept = kept[size[group] > 1]  # windows with a minimiser of their own have no equal
    out = [bare, records[again]]
    if len(kept):
        texts = [strings[i].split() for i in kept.tolist()]
        number: dict[bytes, int] = {}
        ids = np.array([number.setdefault(w, len(number)) for t in texts for w in t], np.uint64)
        some = records[kept]
        begin = np.cumsum([0, *map(len, texts[:-1])])
        inside = np.arange(some["windows"].sum()) - np.repeat(
            np.cumsum(some["windows"]) - some["windows"], some["windows"]
        )
        at = np.repeat(begin, some["windows"]) + inside
        content = np.zeros(len(at), np.uint64)
        for k in range(window):
            content = content * windows.MIX + ids[at + k] + np.uint64(1)
            content ^= content >> np.uint64(32)
        owner = np.repeat(np.arange(len(some)), some["windows"])
        order = np.lexsort((some["start"][owner] + inside, some["sig"][owner], some["order"][owner], content))
        same = np.zeros(len(at), bool)
        here, before = order[1:], order[:-1]
        pairs = np.flatnonzero(content[here] == content[before])
        for k in range(window):  # the hash only sorts; words decide
            pairs = pairs[ids[at[here[pairs]] + k] == ids[at[before[pairs]] + k]]
        same[here[pairs]] = True
        out.append(windows.marked_spans(some, same))
    return windows.spans_table(np.concatenate(out))


def later_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Spans of windows that start earlier too, by document key."""
    packed = windows.pack_runs(docs, word_tokens, window, GROUP_WORDS)
    return packed.groupBy("bucket").applyInArrow(lambda t: _later_windows(t, window), windows.SPANS)


def without_later_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` (the words left, one blank apart) for every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1).cast(pa.binary()), batch.column(2)):
                words = (text.as_py() or b"").split()
                gone = windows.covered(spans, len(words), window)
                if gone.any():
                    left = b" ".join(w for w, x in zip(words, gone.tolist()) if not x)
                else:
                    left = b" ".join(words)
                rows.append((len(words), int(gone.sum()), left))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([r[0] for r in rows], pa.int64()),
                    pa.array([r[1] for r in rows], pa.int64()),
                    pa.array([r[2] for r in rows], pa.binary()).cast(pa.string()),
                ],
                ["doc_id", "n_words", "n_removed", "kept"],
            )

    spans = staged(later_passages(docs, window))
    return windows.with_spans(docs, spans).mapInArrow(
        run, "doc_id long, n_words long, n_removed long, kept string"
    )


def passage_report_job(spark: SparkSession, source: str) -> DataFrame:
    """What passage removal leaves of all documents of a source folder, as digests."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    return without_later_passages(docs).selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept, 256) as kept_sha256"
    )
