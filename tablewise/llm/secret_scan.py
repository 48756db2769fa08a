"""Scan texts for secrets through a ledger of contents already scanned.

Every text is addressed by its SHA-256.  The ledger holds one row per content
and rule version with the places found; only pairs it lacks are scanned, each
content once however many documents carry it, and findings are joined back to
all documents.  ``scan`` keeps the ledger as a stored table that grows by what
each run adds: unchanged contents are not read by a pattern again, and of the
rules only those with a new version run.

Defined cases: a null text is an empty one; repeated rows each get their
findings; an empty table gives an empty result; only ``doc_id`` and ``text``
are read, so other columns never clash.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm.common import let
from tablewise.sources.store import append_part, ledger_parts, read_ledger

LEDGER = "scanned_contents"
LEDGER_SCHEMA = "blob string, rule string, version int, places array<struct<start:int,end:int>>"


@dataclass(frozen=True)
class Rule:
    """A pattern whose matches count when ``group`` has ``least`` or more characters.

    Matches are taken leftmost first and never overlap; one that is too short
    still uses up its characters.  Raise ``version`` whenever the rule changes.
    """

    name: str
    pattern: str
    group: int
    least: int
    version: int = 1


RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    # A run shorter than 32 can't count and can't hide a longer one, so the pattern asks for 32 itself.
    Rule("hex", r"[0-9a-f]{32,}", 0, 32),
)


def places(text: Column, rule: Rule) -> Column:
    """Start and end, in code points, of each match that counts.

    The text between matches (``split``) and the matches themselves alternate,
    so running sums of their lengths give the positions.
    """
    lengths = lambda parts: F.transform(parts, lambda x: F.length(x))
    pattern = F.lit(rule.pattern)
    parts = F.struct(
        lengths(F.split(text, rule.pattern, -1)).alias("gaps"),
        lengths(F.regexp_extract_all(text, pattern, F.lit(0))).alias("matches"),
        lengths(F.regexp_extract_all(text, pattern, F.lit(rule.group))).alias("groups"),
    )

    def found(p: Column) -> Column:
        none = F.array().cast("array<struct<start:int,end:int,size:int>>")
        walk = F.aggregate(
            F.arrays_zip(p["gaps"], p["matches"], p["groups"]),
            F.struct(F.lit(0).alias("at"), none.alias("all")),
            lambda s, e: F.struct(
                (s["at"] + e["gaps"] + F.coalesce(e["matches"], F.lit(0))).alias("at"),
                F.when(
                    e["groups"] >= rule.least,
                    F.concat(
                        s["all"],
                        F.array(
                            F.struct(
                                (s["at"] + e["gaps"]).alias("start"),
                                (s["at"] + e["gaps"] + e["matches"]).alias("end"),
                                e["groups"].alias("size"),
                            )
                        ),
                    ),
                )
                .otherwise(s["all"])
                .alias("all"),
            ),
        )
        return F.transform(walk["all"], lambda e: F.struct(e["start"], e["end"]))

    empty = F.array().cast("array<struct<start:int,end:int>>")
    return F.when(text.rlike(rule.pattern), let(parts, found)).otherwise(empty)


def update_ledger(
    docs: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """The ledger's new rows: unseen pairs of content and rule version, scanned.

    ``ledger`` holds the rows of earlier runs.  Append the result to it.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    blobs = docs.select(F.sha2(text, 256).alias("blob"), text.alias("text"))
    scanned = lambda r: F.struct(
        F.lit(r.name).alias("rule"), F.lit(r.version).alias("version"), places(F.col("text"), r).alias("places")
    )
    if ledger is None:
        unseen = blobs.groupBy("blob").agg(F.first("text").alias("text"))
        return unseen.select("blob", F.inline(F.array(*[scanned(r) for r in rules])))
    current = F.array(*[F.concat_ws(":", F.lit(r.name), F.lit(r.version)) for r in rules])
    seen = ledger.groupBy(F.col("blob").alias("seen_blob")).agg(
        F.collect_set(F.concat_ws(":", "rule", "version")).alias("seen")
    )
    todo = (
        blobs.join(seen, F.col("blob") == F.col("seen_blob"), "left")
        .withColumn("todo", F.array_except(current, F.coalesce("seen", F.array().cast("array<string>"))))
        .where(F.size("todo") > 0)
        .groupBy("blob")
        .agg(F.first("text").alias("text"), F.first("todo").alias("todo"))
    )
    rows = F.filter(
        F.array(
            *[
                F.when(F.array_contains("todo", f"{r.name}:{r.version}"), scanned(r))
                for r in rules
            ]
        ),
        lambda x: x.isNotNull(),
    )
    return todo.select("blob", F.inline(rows))


def findings(docs: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and ``found`` (rule, start, end; in order) for every document.

    ``ledger`` must cover the documents' contents.
    """
    order = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(r.name), F.lit(i))])
    wanted = F.lit(False)
    for r in rules:
        wanted = wanted | ((F.col("rule") == r.name) & (F.col("version") == r.version))
    by_blob = (
        ledger.where(wanted & (F.size("places") > 0))
        .select("blob", "rule", F.inline("places"))
        .groupBy(F.col("blob").alias("of_blob"))
        .agg(F.array_sort(F.collect_set(F.struct("start", order[F.col("rule")].alias("kind"), "end"))).alias("found"))
    )
    paths = docs.select("doc_id", F.sha2(F.coalesce(docs["text"], F.lit("")), 256).alias("blob"))
    names = F.array(*[F.lit(r.name) for r in rules])
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    return paths.join(by_blob, F.col("blob") == F.col("of_blob"), "left").select(
        "doc_id",
        F.transform(
            F.coalesce("found", none),
            lambda e: F.struct(
                F.get(names, e["kind"]).alias("rule"), e["start"].alias("start"), e["end"].alias("end")
            ),
        ).alias("found"),
    )


def secret_report(docs: DataFrame, ledger: DataFrame) -> DataFrame:
    """Counts per kind and the list of places, one row per document."""
    spans = F.array_join(
        F.transform("found", lambda e: F.concat_ws(":", e["rule"], e["start"], e["end"])), ","
    )
    count = lambda rule: F.size(F.filter("found", lambda e: e["rule"] == rule)).cast("long")
    return findings(docs, ledger).select(
        "doc_id",
        *[count(r.name).alias(f"n_{r.name}") for r in RULES],
        F.sha2(spans, 256).alias("base_sha256"),
        spans.alias("spans"),
    )


def scan(docs: DataFrame, source: str, store: str | None = None) -> DataFrame:
    """Add to the stored ledger of ``source`` what it lacks for ``docs`` and return all of it.

    Runs at the same time may both add a content; it counts once.
    """
    spark = docs.sparkSession
    stored = lambda: read_ledger(spark, LEDGER, LEDGER_SCHEMA, source, store)
    known = stored() if ledger_parts(spark, LEDGER, source, store) else None
    append_part(update_ledger(docs, known), LEDGER, uuid.uuid4().hex, source, store)
    return stored()


def secret_report_job(spark: SparkSession, source: str, store: str | None = None) -> DataFrame:
    """Secrets in all documents of a source folder; contents that earlier runs scanned are looked up."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    return secret_report(docs, scan(docs, source, store))
