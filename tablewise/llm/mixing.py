"""Mix sources to target sizes by dependent rounding.

Every document of a source is wanted the same fractional number of times.  The
whole part is taken as it is; the fractions are rounded together.  Inside a
small cell of documents, largest first, each document's fraction is paired with
the pool of those after it, and words move between the two at random until one
side is integral, so the cell's expected words stay exactly what they were.  At
most one document of a cell keeps a fraction, as a rule its smallest.  These
leftovers form the next level's cells, up to one per source.

Defined cases: a null text has no words, and a document without words is taken
the whole part of its rate; a null source is a source of its own, last in
order; rows with equal ``doc_id``, source and size are rounded as one unit and
share the result; an empty table gives an empty result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewise.llm.common import let, staged, words_of

WEIGHTS = (5.0, 2.0, 1.0)
TOTAL_SHARE = 1.5
MAX_COPIES = 2.0
#: Documents in a cell, on average.
CELL = 100
SEED = 20_240_501


def source_targets(
    sizes: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = TOTAL_SHARE,
    most: float = MAX_COPIES,
) -> DataFrame:
    """One row per source: size, documents and target words.

    Targets follow the weights, but none exceeds ``most`` times its source.
    With sources ordered by how soon they reach that limit, the level that
    shares out everything is the largest of those found by capping the first
    none, one, two... of them.
    """
    by_source = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("source_docs")
    )
    # These windows see one row per source, never documents.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ranked = by_source.withColumn(
        "weight", F.get(F.array(*[F.lit(w) for w in weights]), F.pmod(place, F.lit(len(weights))))
    )
    cap = most * F.col("source_size")
    ahead = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    every = Window.partitionBy()
    level = F.try_divide(
        share * F.sum("source_size").over(every) - F.coalesce(F.sum(cap).over(ahead), F.lit(0.0)),
        F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(ahead), F.lit(0.0)),
    )
    return (
        ranked.withColumn("level", level)
        .withColumn("level", F.max("level").over(every))
        .select(
            "source",
            "source_size",
            "source_docs",
            F.least(cap, F.col("level") * F.col("weight")).alias("target"),
        )
    )


def _settle(cell: Column, seed: int) -> Column:
    """Round the fractions of one cell; ``cell`` lists (w, id, p) with the largest first.

    The pool after the current document is kept as its words, its expected
    words, and the line ``p * a + b`` that its fractions have been moved along.
    """
    start = F.struct(
        F.aggregate(cell, F.lit(0.0), lambda t, e: t + e["w"]).alias("words"),
        F.aggregate(cell, F.lit(0.0), lambda t, e: t + e["w"] * e["p"]).alias("mass"),
        F.lit(1.0).alias("a"),
        F.lit(0.0).alias("b"),
        F.slice(F.transform(cell, lambda e: F.struct(e["w"], e["id"], e["p"])), 1, 0).alias("done"),
    )

    def step(s: Column, e: Column) -> Column:
        def paired(q: Column) -> Column:
            def moved(g: Column) -> Column:
                draw = F.pmod(F.xxhash64(e["id"], F.lit(seed)), F.lit(2**40)) / float(2**40)
                return F.when(draw * (g["up"] + g["down"]) < g["down"], rise(g)).otherwise(fall(g))

            def rise(g: Column) -> Column:
                keep = 1 - F.coalesce(F.try_divide(g["up"], q["mass"]), F.lit(0.0))
                p = F.when(g["up"] >= e["w"] * (1 - q["p"]), F.lit(1.0)).otherwise(
                    q["p"] + g["up"] / e["w"]
                )
                return after(p, q["mass"] - g["up"], s["a"] * keep, s["b"] * keep)

            def fall(g: Column) -> Column:
                keep = 1 - F.coalesce(F.try_divide(g["down"], q["words"] - q["mass"]), F.lit(0.0))
                p = F.when(g["down"] >= e["w"] * q["p"], F.lit(0.0)).otherwise(
                    q["p"] - g["down"] / e["w"]
                )
                return after(p, q["mass"] + g["down"], s["a"] * keep, 1 - (1 - s["b"]) * keep)

            def after(p: Column, mass: Column, a: Column, b: Column) -> Column:
                return F.struct(
                    q["words"].alias("words"),
                    mass.alias("mass"),
                    a.alias("a"),
                    b.alias("b"),
                    F.concat(
                        s["done"],
                        F.array(F.struct(e["w"].alias("w"), e["id"].alias("id"), p.alias("p"))),
                    ).alias("done"),
                )

            return let(
                F.struct(
                    F.least(e["w"] * (1 - q["p"]), q["mass"]).alias("up"),
                    F.least(e["w"] * q["p"], q["words"] - q["mass"]).alias("down"),
                ),
                moved,
            )

        p = F.greatest(F.lit(0.0), F.least(F.lit(1.0), e["p"] * s["a"] + s["b"]))
        return let(
            F.struct(
                p.alias("p"),
                F.greatest(F.lit(0.0), s["words"] - e["w"]).alias("words"),
                F.greatest(
                    F.lit(0.0), F.least(s["mass"] - e["w"] * p, s["words"] - e["w"])
                ).alias("mass"),
            ),
            paired,
        )

    return F.aggregate(cell, start, step, lambda s: s["done"])


def _near_integer(p: Column) -> Column:
    return (p < 1e-9) | (p > 1 - 1e-9)


def mix_counts(docs: DataFrame) -> DataFrame:
    """How often each document is taken: ``doc_id, source, size, source_size, target, copies``.

    One row per distinct (doc_id, source, size), with ``n_rows`` equal rows.
    """
    sizes = staged(
        docs.select("doc_id", "source", F.size(words_of(docs["text"])).cast("long").alias("size"))
    )
    targets = staged(source_targets(sizes)).withColumnRenamed("source", "of_source")
    rate = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    whole = F.floor(rate + 1e-9)
    units = staged(
        sizes.groupBy("doc_id", "source", "size")
        .agg(F.count("*").alias("n_rows"))
        .join(F.broadcast(targets) if _few(targets) else targets,
              F.col("source").eqNullSafe(F.col("of_source")))
        .select(
            "doc_id", "source", "size", "n_rows", "source_size", "source_docs", "target",
            whole.alias("whole"),
            F.greatest(F.lit(0.0), rate - whole).alias("p"),
            F.xxhash64("doc_id", "source", "size").alias("id"),
        )
    )
    # ``id`` only has to be unique inside a source for the draw; results go back by it.
    left = units.where("size > 0 and p > 1e-9").select(
        "source", "id", (F.col("size") * F.col("n_rows")).cast("double").alias("w"), "p"
    )
    decided = []
    most = left.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    while most:
        cells = -(-most // CELL)
        counts = left.groupBy("source").count().select(
            F.col("source").alias("of_source"), F.ceil(F.col("count") / CELL).alias("cells")
        )
        cell = left.join(
            F.broadcast(counts) if _few(counts) else counts,
            F.col("source").eqNullSafe(F.col("of_source")),
        ).withColumn("cell", F.pmod(F.xxhash64("id", F.lit(cells)), F.col("cells")))
        largest_first = F.reverse(F.array_sort(F.collect_list(F.struct("w", "id", "p"))))
        settled = staged(
            cell.groupBy("source", "cell")
            .agg(largest_first.alias("members"))
            .select("source", F.inline(_settle(F.col("members"), SEED + len(decided))))
        )
        if most == 1 or cells == 1:
            draw = F.pmod(F.xxhash64("id", F.lit(SEED - 1)), F.lit(2**40)) / float(2**40)
            last = F.when(_near_integer(F.col("p")), F.round("p")).otherwise(
                (draw < F.col("p")).cast("double")
            )
            decided.append(settled.select("source", "id", last.alias("extra")))
            break
        decided.append(
            settled.where(_near_integer(F.col("p"))).select("source", "id", F.round("p").alias("extra"))
        )
        left = settled.where(~_near_integer(F.col("p"))).select("source", "id", "w", "p")
        most = left.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    copies = F.col("whole")
    if decided:
        extras = reduce(DataFrame.unionAll, decided).select(
            F.col("source").alias("of_source"), F.col("id").alias("of_id"), "extra"
        )
        units = units.join(
            extras,
            (F.col("id") == F.col("of_id")) & F.col("source").eqNullSafe(F.col("of_source")),
            "left",
        )
        copies = copies + F.coalesce(F.col("extra"), F.lit(0.0))
    return units.select(
        "doc_id", "source", "size", "n_rows", "source_size", "target", copies.cast("int").alias("copies")
    )


def _few(by_source: DataFrame, most: int = 100_000) -> bool:
    """Whether a table with one row per source is small enough to broadcast."""
    return by_source.limit(most + 1).count() <= most


def mix_report(docs: DataFrame) -> DataFrame:
    """Every document with the words the mix takes from it."""
    return mix_counts(docs).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).alias("taken"),
        "source",
        F.explode(F.expr("array_repeat(copies, cast(n_rows as int))")).alias("copies"),
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, each repeated as often as the mix takes it."""
    counts = mix_counts(docs).where("copies > 0").select(
        F.struct("doc_id", "source", "size").alias("mixed_key"), "copies"
    )
    key = F.struct("doc_id", "source", F.size(words_of(docs["text"])).cast("long").alias("size"))
    columns = [docs[c] for c in docs.columns]
    return (
        docs.select(F.struct(*columns).alias("doc"), key.alias("key"))
        .join(counts, F.col("key").eqNullSafe(F.col("mixed_key")))
        .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
        .select("doc.*")
    )


def mix_report_job(spark: SparkSession, source: str) -> DataFrame:
    """Mix all documents of a source folder to the default weights."""
    return mix_report(spark.read.parquet(f"{source}/documents.parquet"))
