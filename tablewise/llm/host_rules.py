"""Quality rules for documents, judged per document and per host.

Each document is measured in its own row.  Failures are then counted per host
(the ``source`` column), each host's failure rate is shrunk towards the corpus
with a beta prior fitted to all hosts, and documents of hosts that mostly fail
are rejected too.

Defined cases: a null text has no words (and so fails); a null source is a host
of its own; an empty table gives an empty result; repeated rows are judged
alike; only ``doc_id``, ``text`` and ``source`` are read, other columns never
clash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm.common import let, staged, words_of

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW_WORDS = 5
#: A host is rejected when its shrunk failure rate is above this.
MAX_HOST_FAILURE_RATE = 0.5


def _repeated_words(words: Column) -> Column:
    """Words inside a five-word window that occurs at least twice in the array.

    Most texts repeat no window, which the hashes alone prove; only the others
    pay for the sort that finds the positions.
    """

    def covered(starts: Column) -> Column:
        reach = F.transform(
            starts,
            lambda p, k: F.least(
                F.lit(WINDOW_WORDS), F.coalesce(F.get(starts, k + 1) - p, F.lit(WINDOW_WORDS))
            ),
        )
        return F.aggregate(reach, F.lit(0).cast("long"), lambda total, x: total + x)

    def repeated_starts(ordered: Column) -> Column:
        twice = F.filter(
            ordered,
            lambda e, k: (e["h"] == F.get(ordered, k - 1)["h"])
            | (e["h"] == F.get(ordered, k + 1)["h"]),
        )
        return F.array_sort(F.transform(twice, lambda e: e["i"]))

    def from_hashes(hashes: Column) -> Column:
        ordered = F.array_sort(
            F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        )
        return F.when(
            F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")
        ).otherwise(let(let(ordered, repeated_starts), covered))

    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS),
        lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW_WORDS)]),
    )
    return F.when(F.size(words) >= WINDOW_WORDS, let(windows, from_hashes)).otherwise(
        F.lit(0).cast("long")
    )


def _repeated_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))


def _fails(n_words: Column, n_repeat_words: Column) -> Column:
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def document_fails(text: Column) -> Column:
    """``base_failed`` of ``document_measures`` alone, without the measures that it does not need."""
    return let(words_of(text), lambda words: _fails(F.size(words), _repeated_words(words)))


def document_measures(text: Column) -> Column:
    """Struct of a text's measures and ``base_failed``."""
    whole = F.coalesce(text, F.lit(""))

    def measures(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            (F.length(whole) - F.length(F.regexp_replace(whole, r"[#*$%&|<>]", "")))
            .cast("long")
            .alias("n_symbols"),
            _repeated_lines(whole).alias("n_dup_lines"),
            _repeated_words(words).alias("n_repeat_words"),
        )

    def judged(m: Column) -> Column:
        return F.struct(
            *[
                m[c].alias(c)
                for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
            ],
            _fails(m["n_words"], m["n_repeat_words"]).alias("base_failed"),
        )

    return let(let(words_of(text), measures), judged)


def host_rates(judged: DataFrame) -> DataFrame:
    """One row per host: documents, failures and the failure rate under the fitted beta prior.

    ``judged`` has ``source`` and ``base_failed``.  The prior's mean is the
    corpus failure rate; its strength comes from how much more the hosts' rates
    vary than chance alone would explain.  Hosts that do not differ share one rate.
    The counts are stored first, as the prior and the rates both read them.
    """
    hosts = staged(
        judged.groupBy("source").agg(
            F.count("*").alias("host_docs"),
            F.sum(F.col("base_failed").cast("long")).alias("host_failures"),
        )
    )
    n, f = F.col("host_docs").cast("double"), F.col("host_failures").cast("double")
    total = hosts.agg(
        F.count("*").cast("double").alias("k"),
        F.sum(n).alias("n"),
        F.sum(f).alias("f"),
        F.sum(f * f / n).alias("ff"),
        F.sum(n * n).alias("nn"),
    )
    mean = F.col("f") / F.col("n")
    spread = F.try_divide(F.col("ff") - F.col("f") * mean, mean * (1 - mean)) - (F.col("k") - 1)
    room = F.col("n") - F.col("nn") / F.col("n") - (F.col("k") - 1)
    overlap = F.greatest(F.coalesce(F.try_divide(spread, room), F.lit(0.0)), 1 / (F.col("n") + 1))
    prior = total.where("n > 0").select(
        F.struct(
            mean.alias("mean"), (1 / F.least(overlap, F.lit(0.999)) - 1).alias("strength")
        ).alias("prior")
    )
    return (
        hosts.withColumn("prior", prior.scalar())
        .withColumn(
            "host_failure_rate",
            (f + F.col("prior.mean") * F.col("prior.strength")) / (n + F.col("prior.strength")),
        )
        .drop("prior")
    )


def quality_report(docs: DataFrame, max_host_failure_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """Every document with its measures, its host's failure rate and whether it is kept."""
    judged = staged(
        docs.select("doc_id", "source", document_measures(docs["text"]).alias("m")).select(
            "doc_id", "source", "m.*"
        )
    )
    hosts = host_rates(judged).withColumnRenamed("source", "host")
    return judged.join(hosts, F.col("source").eqNullSafe(F.col("host")), "left").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & (F.col("host_failure_rate") <= max_host_failure_rate)).alias("kept"),
        "source",
        "host_failure_rate",
    )


def keep_good_documents(
    docs: DataFrame, max_host_failure_rate: float = MAX_HOST_FAILURE_RATE
) -> DataFrame:
    """The rows of ``docs`` that pass the rules and whose host does not mostly fail.

    The rules are row-local, so they are worked out again here instead of being
    joined on: only the few rejected hosts travel.
    """
    failed = document_fails(docs["text"])
    hosts = staged(
        host_rates(docs.select("source", failed.alias("base_failed")))
        .where(F.col("host_failure_rate") > max_host_failure_rate)
        .select(F.col("source").alias("rejected_host"))
    )
    return docs.where(~failed).join(
        hosts, docs["source"].eqNullSafe(hosts["rejected_host"]), "left_anti"
    )


def quality_report_job(spark: SparkSession, source: str) -> DataFrame:
    """Quality report over all documents of a source folder."""
    return quality_report(spark.read.parquet(f"{source}/documents.parquet"))
