"""Send the windows of all texts to where equal ones meet.

A window is a fixed number of consecutive tokens (words or bytes).  Its
*minimiser* is the token group inside it with the smallest hash, so equal
windows have equal minimisers.  Consecutive windows that share one make a *run*:
they travel together, as one string, to the bucket the minimiser names.  A run
met before in the same batch is not sent again.

There are as many buckets as the texts fill, so each stays small however much
there is.  Groups so common that they would fill a bucket alone are minimisers
only of windows that hold no other: at the borders of a passage that much of the
corpus shares, windows go by the varied text next to it, and inside it they are
equal and sent once a batch.

Runs of a batch that go to one bucket are concatenated and compressed; their
fields lie beside them as packed ``RUN`` records.  Repeats that need no further
look (see ``pack_runs``) travel as records without strings, spread over the
buckets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.llm.common import doc_order, doc_sig

#: order and sig: the document's key; start: first window; windows: how many;
#: size: bytes of the string; key: minimiser; gram: its first token, from start;
#: many: another copy was left out.
RUN = np.dtype(
    [
        ("order", "<i8"),
        ("sig", "<i8"),
        ("start", "<i8"),
        ("windows", "<i4"),
        ("size", "<i4"),
        ("key", "<u4"),
        ("gram", "<u2"),
        ("many", "u1"),
    ]
)
PACKED = "bucket int, runs binary, strings binary"
SPANS = "doc_order long, doc_sig long, start long, windows int"
#: Tokens looked at together, and bytes of strings held before they are sent.
STRETCH = 1 << 20
HELD_BYTES = 48 << 20
POSITION_BITS = 21
#: Bytes of text whose runs make up one bucket.
BUCKET_BYTES = 64 << 20
#: Bytes that a run takes on its way, about.
RUN_BYTES = 256
#: Common groups are looked for in one of so many documents; at most so many are set apart.
#: Both only level the buckets: windows meet their equals with any choice of common groups.
LOOKED_AT = 1_024
MOST_COMMON = 1 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)
NONE_COMMON = np.empty(0, np.uint64)


@dataclass(frozen=True)
class Tokens:
    """A text as tokens: ``data[first[i]:last[i]]`` is token i, with hash ``hashes[i]``."""

    data: bytes
    first: np.ndarray
    last: np.ndarray
    hashes: np.ndarray


def keyed(docs: DataFrame, *more: str) -> DataFrame:
    """``doc_order, doc_sig, text`` (and ``more``)."""
    return docs.select(doc_order(docs), doc_sig(docs), "text", *more)


def group_hashes(hashes: np.ndarray, group: int) -> np.ndarray:
    """A hash for each ``group`` consecutive tokens; ``group`` is a power of two."""
    grams, width = hashes, 1
    factor = MIX
    while width < group:
        grams = grams[:-width] * factor + grams[width:]
        factor = np.uint64(int(factor) ** 2 % 2**64)
        width *= 2
    grams = (grams ^ grams >> np.uint64(31)) * MIX
    return grams ^ grams >> np.uint64(29)


def runs_of(hashes: np.ndarray, window: int, group: int, common: np.ndarray = NONE_COMMON) -> tuple[np.ndarray, ...]:
    """First window, number of windows, minimiser and its place of each run.

    ``common`` has the sorted hashes, without their place bits, of groups to avoid as minimisers.
    """
    n = len(hashes) - window + 1
    grams = group_hashes(hashes, group)
    if len(common):
        bare = grams >> np.uint64(POSITION_BITS)
        avoid = common[np.minimum(np.searchsorted(common, bare), len(common) - 1)] == bare
        grams = grams >> np.uint64(1) | avoid.astype(np.uint64) << np.uint64(63)
    # The place in the low bits makes the leftmost of equal groups the smallest.
    low = np.uint64((1 << POSITION_BITS) - 1)
    least = grams & ~low | np.arange(len(grams), dtype=np.uint64)
    reach, width = window - group + 1, 1
    while 2 * width <= reach:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:n], least[reach - width :][:n])
    first = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    least = least[first]
    keys = least >> np.uint64(POSITION_BITS)
    return first, np.diff(first, append=n), keys, (least & low).astype(np.int64) - first


def _sent(found: dict[bytes, list], again: list[tuple], buckets: int) -> Iterator[pa.RecordBatch]:
    """``PACKED`` rows of the runs found, by bucket, and of the copies left out."""
    squeeze = zstandard.ZstdCompressor(level=3)

    def row(bucket: int, records: np.ndarray, strings: bytes) -> pa.RecordBatch:
        columns = b"".join(records[c].tobytes() for c in RUN.names)
        return pa.RecordBatch.from_pydict(
            {
                "bucket": pa.array([bucket], pa.int32()),
                "runs": [squeeze.compress(columns)],
                "strings": [squeeze.compress(strings)],
            }
        )

    if found:
        fields = np.array(list(found.values()), np.int64)
        records = _records(fields)
        records["key"] = fields[:, 5] // buckets
        bucket = fields[:, 5] % buckets
        order = np.argsort(bucket, kind="stable")
        strings = list(found)
        edges = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=buckets))
        for a, b in zip(edges, edges[1:]):
            members = order[a:b]
            yield row(int(bucket[order[a]]), records[members], b"".join([strings[i] for i in members.tolist()]))
    for k in range(0, len(again), 50_000):
        part = _records(np.array(again[k : k + 50_000], np.int64))
        yield row(int(part["sig"][0]) % buckets, part, b"")


def _records(fields: np.ndarray) -> np.ndarray:
    records = np.zeros(len(fields), RUN)
    for i, c in enumerate(("order", "sig", "start", "windows", "size")):
        records[c] = fields[:, i]
    records["gram"], records["many"] = fields[:, 6], fields[:, 7]
    return records


def packed_batches(
    batches: Iterator[pa.RecordBatch],
    tokens: Callable[[bytes], Tokens],
    window: int,
    group: int,
    buckets: int,
    common: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """``PACKED`` rows of the runs of one task's texts."""
    found: dict[bytes, list] = {}
    again: list[tuple] = []
    held = 0
    for batch in batches:
        orders, sigs = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        texts = batch.column(2).cast(pa.binary())
        for k in np.lexsort((sigs, orders)).tolist():
            text = tokens(texts[k].as_py() or b"")
            order, sig = int(orders[k]), int(sigs[k])
            for at in range(0, len(text.hashes) - window + 1, STRETCH):
                stretch = text.hashes[at : at + STRETCH + window - 1]
                first, windows, keys, grams = runs_of(stretch, window, group, common)
                first += at
                begin, end = text.first[first], text.last[first + windows + window - 2]
                held += int((end - begin).sum())
                for start, n, key, gram, x, y in zip(
                    *(v.tolist() for v in (first, windows, keys, grams, begin, end))
                ):
                    run = [order, sig, start, n, y - x, key, gram, 0]
                    old = found.setdefault(text.data[x:y], run)
                    if old is run or old[:3] == run[:3]:  # new, or the same document in a repeated row
                        continue
                    if run[:3] < old[:3]:  # an earlier batch held a later document
                        old[:3], run[:3] = run[:3], old[:3]
                    old[7] = run[7] = 1
                    again.append(run)
            if held > HELD_BYTES:
                yield from _sent(found, again, buckets)
                found, again, held = {}, [], 0
    yield from _sent(found, again, buckets)


def common_groups(
    docs: DataFrame, tokens: Callable[[bytes], Tokens], group: int, often: int, looked_at: int
) -> np.ndarray:
    """Sorted hashes of the groups that occur more than ``often`` times, by what one in ``looked_at`` documents shows."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                hashes = tokens(text.as_py() or b"").hashes
                for at in range(0, len(hashes) - group + 1, STRETCH):
                    grams = group_hashes(hashes[at : at + STRETCH + group - 1], group) >> np.uint64(POSITION_BITS)
                    key, n = np.unique(grams, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(key.astype(np.int64)), pa.array(n)], ["key", "n"])

    found = (
        docs.select("text")
        .sample(1 / looked_at, seed=1)
        .mapInArrow(counted, "key long, n long")
        .groupBy("key")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") * looked_at > often)
        .orderBy(F.col("n").desc(), "key")
        .limit(MOST_COMMON)
    )
    return np.sort(found.toArrow()["key"].to_numpy().astype(np.uint64))


def pack_runs(docs: DataFrame, tokens: Callable[[bytes], Tokens], window: int, group: int) -> DataFrame:
    """The runs of all texts as ``PACKED`` rows, dealt out by bucket.

    Of equal runs held together, the one of the smallest document key and start
    is sent, marked ``many``; the others become records without a string.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // BUCKET_BYTES))
    common = common_groups(docs, tokens, group, BUCKET_BYTES // RUN_BYTES, LOOKED_AT)
    return (
        keyed(docs)
        .mapInArrow(lambda batches: packed_batches(batches, tokens, window, group, buckets, common), PACKED)
        .repartition(buckets, "bucket")
    )


def unpack_runs(rows: pa.Table) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """Records with strings, their strings, and the records without."""
    records, strings, bare = [], [], []
    grow = zstandard.ZstdDecompressor()
    for packed, text in zip(rows["runs"], rows["strings"]):
        columns = grow.decompress(packed.as_py())
        part = np.empty(len(columns) // RUN.itemsize, RUN)
        at = 0
        for c in RUN.names:
            size = RUN[c].itemsize * len(part)
            part[c] = np.frombuffer(columns[at : at + size], RUN[c])
            at += size
        text = text.as_py()
        data = grow.decompress(text) if part["size"].any() else b""
        if data:
            ends = np.cumsum(part["size"], dtype=np.int64)
            strings += [data[a:b] for a, b in zip((ends - part["size"]).tolist(), ends.tolist())]
            records.append(part)
        else:
            bare.append(part)
    none = np.empty(0, RUN)
    return np.concatenate([none, *records]), strings, np.concatenate([none, *bare])


def spans_table(records: np.ndarray) -> pa.Table:
    """``SPANS`` rows from records."""
    return pa.table(
        {
            "doc_order": records["order"],
            "doc_sig": records["sig"],
            "start": records["start"],
            "windows": records["windows"],
        }
    )


def marked_spans(records: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Records of the stretches of marked windows; ``marks`` has the windows of all records in turn."""
    if not marks.any():
        return records[:0]
    ends = np.cumsum(records["windows"], dtype=np.int64)
    owner = np.repeat(np.arange(len(records)), records["windows"])
    fresh = np.ones(len(marks), bool)
    fresh[1:] = (owner[1:] != owner[:-1]) | ~marks[:-1]
    first = np.flatnonzero(marks & fresh)
    stop = np.ones(len(marks), bool)
    stop[:-1] = (owner[1:] != owner[:-1]) | ~marks[1:]
    last = np.flatnonzero(marks & stop)
    out = records[owner[first]]
    out["start"] += first - (ends - records["windows"])[owner[first]]
    out["windows"] = last - first + 1
    return out


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``doc_id, text, spans`` for every row of ``docs``; null where nothing was found."""
    texts = keyed(docs, F.col("doc_id").cast("long").alias("doc_id"))
    by_doc = spans.groupBy(F.col("doc_order").alias("order_"), F.col("doc_sig").alias("sig_")).agg(
        F.collect_list(F.struct("start", "windows")).alias("spans")
    )
    return texts.join(
        by_doc, (F.col("doc_order") == F.col("order_")) & (F.col("doc_sig") == F.col("sig_")), "left"
    ).select("doc_id", "text", "spans")


def covered(spans: pa.Scalar, size: int, window: int) -> np.ndarray:
    """Which of ``size`` tokens lie in one of the windows of ``spans``."""
    steps = np.zeros(size + 1, np.int32)
    if spans.is_valid:
        start = spans.values.field(0).to_numpy()
        np.add.at(steps, start, 1)
        np.add.at(steps, start + spans.values.field(1).to_numpy() + window - 1, -1)
    return np.cumsum(steps[:-1]) > 0
