"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint holds, for each of 64 bits, the majority over the hashes of a
text's word shingles.  Two texts link when their fingerprints differ in few
bits.  Fingerprints are cut into segments: if two differ in at most ``d`` bits,
one of their segments differs in very few, so it is enough to enumerate that
small Hamming ball around each segment, fetch the table rows with such a
segment, and check the whole distance.

Equal fingerprints are one table row.  Before the search, every row is tried
against the smallest one that shares a segment; rows joined that way are not
paired again, so a dense group costs links in proportion to its size.

Defined cases: a null or blank text has fingerprint zero, linked like any other;
a text of fewer words than a shingle is one shingle; repeated rows share their
component; a null ``doc_id`` is never a component's id unless all its ids are null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm.common import doc_order, doc_sig, staged
from tablewise.llm.components import components

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
BITS = 64
SEGMENTS = 3
#: Shingles whose bits are held at once.
BLOCK = 1 << 18


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one UTF-8 text as an unsigned number."""
    words = text.lower().split()  # on bytes: A-Z only, and the same white space as elsewhere
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[shingle_words - 1 :] if len(words) > shingle_words else ends[-1:]
    first = np.concatenate(([0], ends[: len(last) - 1] + 1))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(line[a:b], SEED) for a, b in zip(first.tolist(), last.tolist())), "<u8", len(last)
    )
    ones = np.zeros(BITS, np.int64)
    for k in range(0, len(hashes), BLOCK):
        bits = np.unpackbits(hashes[k : k + BLOCK].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``doc_sig`` and ``fp`` (the fingerprint's bits as a signed long) for every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).cast(pa.binary())
            found = np.fromiter(
                (fingerprint(x.as_py() or b"", shingle_words) for x in texts), np.uint64, len(texts)
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(found.view(np.int64))], ["doc_id", "doc_sig", "fp"]
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), doc_sig(docs), "text").mapInArrow(
        run, "doc_id long, doc_sig long, fp long"
    )


def _segments(count: int, distance: int) -> list[tuple[int, int, int]]:
    """(shift, width, radius) of each segment.

    With ``distance = count * r + extra``, two fingerprints within the distance
    agree up to ``r`` bits in one of the first ``extra + 1`` segments or up to
    ``r - 1`` in one of the others; else they would differ in more bits overall.
    """
    edges = [round(BITS * i / count) for i in range(count + 1)]
    r, extra = divmod(distance, count)
    return [
        (a, b - a, r if i <= extra else r - 1) for i, (a, b) in enumerate(zip(edges, edges[1:]))
    ]


def _ball(width: int, radius: int) -> list[int]:
    """All masks of up to ``radius`` bits among ``width``."""
    masks = {0}
    for _ in range(radius):
        masks |= {m | 1 << i for m in masks for i in range(width)}
    return sorted(masks)


def links(table: DataFrame, distance: int = MAX_DISTANCE, segments: int = SEGMENTS) -> DataFrame:
    """``a, b``: links that connect what fingerprints within ``distance`` bits connect.

    ``table`` has distinct fingerprints ``fp``.  Pairs that other links join
    already may be left out; components are the same as with all of them.
    """
    cuts = [c for c in _segments(segments, distance) if c[2] >= 0]
    value = lambda shift, width: F.shiftrightunsigned("fp", shift).bitwiseAND((1 << width) - 1)
    near = lambda a, b: F.bit_count(a.bitwiseXOR(b)) <= distance
    keyed = table.select(
        "*",
        F.inline(
            F.array(*[F.struct(F.lit(i).alias("cut"), value(s, w).alias("key")) for i, (s, w, _) in enumerate(cuts)])
        ),
    )
    smallest = keyed.groupBy(F.col("cut").alias("cut_"), F.col("key").alias("key_")).agg(F.min("fp").alias("a"))
    to_smallest = staged(
        keyed.join(smallest, (F.col("cut") == F.col("cut_")) & (F.col("key") == F.col("key_")))
        .where((F.col("a") != F.col("fp")) & near(F.col("a"), F.col("fp")))
        .select("a", F.col("fp").alias("b"))
        .distinct()
    )
    roots = components(to_smallest)
    grouped = staged(
        table.join(roots, table["fp"] == roots["node"], "left").select(
            "fp", F.coalesce("root", "fp").alias("group")
        )
    )
    rows = grouped.select(
        F.col("fp").alias("b"),
        F.col("group").alias("group_b"),
        F.inline(
            F.array(*[F.struct(F.lit(i).alias("cut_"), value(s, w).alias("key_")) for i, (s, w, _) in enumerate(cuts)])
        ),
    )

    def probes(i: int, cut: tuple[int, int, int]) -> Column:
        shift, width, radius = cut
        masks = F.array(*[F.lit(m).cast("long") for m in _ball(width, radius)])
        return F.transform(
            masks,
            lambda m: F.struct(F.lit(i).alias("cut"), value(shift, width).bitwiseXOR(m).alias("key")),
        )

    asked = grouped.select("fp", "group", F.inline(F.concat(*[probes(i, c) for i, c in enumerate(cuts)])))
    found = (
        asked.join(rows, (F.col("cut") == F.col("cut_")) & (F.col("key") == F.col("key_")))
        .where((F.col("group") != F.col("group_b")) & near(F.col("fp"), F.col("b")))
        .select(F.least("group", "group_b").alias("a"), F.greatest("group", "group_b").alias("b"))
        .distinct()
    )
    return to_smallest.unionAll(found)


def _labelled(found: DataFrame, label: Column, distance: int) -> tuple[DataFrame, DataFrame]:
    """``of_fp, root``: the component of each fingerprint; ``of_root, label``: the smallest label in each."""
    table = staged(found.groupBy("fp").agg(F.min(label).alias("least")))
    roots = components(links(table.select("fp"), distance))
    classes = table.join(roots, table["fp"] == roots["node"], "left").select(
        F.col("fp").alias("of_fp"), "least", F.coalesce("root", "fp").alias("root")
    )
    labels = classes.groupBy(F.col("root").alias("of_root")).agg(F.min("least").alias("label"))
    return classes.select("of_fp", "root"), labels


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document."""
    found = staged(fingerprints(docs, shingle_words).select("doc_id", "fp"))
    classes, ids = _labelled(found, F.col("doc_id"), distance)
    classes = classes.join(ids, F.col("root") == F.col("of_root")).select("of_fp", F.col("label").alias("component_id"))
    return found.join(classes, F.col("fp") == F.col("of_fp")).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def one_of_each_group(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE
) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: each component keeps one row, that of its smallest key.

    The key is the id with a hash of the text, so documents without an id, or
    different ones that share an id, each stand for their own component.
    """
    found = fingerprints(docs, shingle_words)
    found = staged(found.select(doc_order(found), "doc_sig", "fp"))
    _, keys = _labelled(found, F.struct("doc_order", "doc_sig"), distance)
    kept = keys.select(F.col("label.doc_order").alias("kept_order"), F.col("label.doc_sig").alias("kept_sig"))
    # Copies of a row have one key; most of them go before the shuffle.  Its own columns stay inside ``doc``.
    row = F.struct(*[docs[c] for c in docs.columns]).alias("doc")
    rows = docs.select(row, doc_order(docs), doc_sig(docs)).dropDuplicates(["doc_order", "doc_sig"])
    return rows.join(
        kept, (F.col("doc_order") == F.col("kept_order")) & (F.col("doc_sig") == F.col("kept_sig")), "left_semi"
    ).select("doc.*")


def near_duplicates_job(spark: SparkSession, source: str) -> DataFrame:
    """Near-duplicate groups over all documents of a source folder."""
    return near_duplicates(spark.read.parquet(f"{source}/documents.parquet"))
