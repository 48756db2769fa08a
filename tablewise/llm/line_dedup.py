"""Remove lines that an earlier line nearly repeats, by an exact set-similarity join.

A line is the set of its words.  Two lines match at a Jaccard similarity of
``SIMILARITY`` or more; of each match the later line goes (later: larger
document id, or further down in the same document).  With words ordered by
rarity, matching lines share one of their first few, so only lines that meet on
such a word are compared, and only while their lengths and the places of that
word still allow a match.  A bitmap of each set, two for long lines, then bounds how
much two lines differ, and the lines that pass are compared word by word.

Of equal sets only the first takes part in the join.  Each line is first tried
against the earliest one that it meets on each word; what that settles is not
paired any further, so a large group of near-copies costs comparisons in
proportion to its size.

Defined cases: blank lines stay and match nothing; a null text has no lines;
null ids come after all others; rows with equal id and text are one document and
get the same result; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewise.llm.common import WHITE, doc_order, doc_sig, let, remove_staged, staged, staged_at, staged_by, words_of

SIMILARITY = 0.8
#: Words are ordered by how often their share of so many groups occurs (a power of two).
WORD_GROUPS = 1 << 17
#: Lines of so many words have a second bitmap, as they fill the first one.
LONG_LINE = 64
#: Added to ``at`` in the posts of settled lines: past any size, so they match nothing earlier any more.
SETTLED = 1 << 30

#: A line's place: its document's key and the position in the document.
PLACE = ["doc_order", "doc_sig", "pos"]
X_PLACE = [f"x_{c}" for c in PLACE]
SET = ["set_hash", "size", "bits", "more_bits"]


def _group(word_hash: Column) -> Column:
    return word_hash.bitwiseAND(F.lit(WORD_GROUPS - 1).cast("long")).cast("int")


def _split_words(text: Column) -> Column:
    """The words of a text without line breaks, with empty ones between.

    Nearly all texts have no other white space than blanks, for which no pattern is needed.
    """
    return F.when(text.rlike(r"[\t\x0B\f\r]"), F.split(text, WHITE)).otherwise(F.split(text, " "))


def word_rarity(docs: DataFrame) -> Column:
    """An array with, for each group of words, a level that rises with its count over all documents.

    The array has ``WORD_GROUPS`` entries whatever the corpus, so it fits into the plan.
    """
    text = F.replace(docs["text"], F.lit("\n"), F.lit(" "))
    words = docs.select(F.explode(_split_words(text)).alias("word")).where("word <> ''")
    counts = words.groupBy(_group(F.xxhash64("word")).alias("g")).count()
    levels = [0] * WORD_GROUPS
    for g, level in counts.select("g", F.round(5 * F.log2("count")).cast("int")).collect():
        levels[g] = level
    return F.split(F.lit(",".join(map(str, levels))), ",").cast("array<int>")


def _first_words(size: Column, similarity: float) -> Column:
    """Of how many of their rarest words two matching sets must share one."""
    return size - F.ceil(similarity * size - 1e-9).cast("int") + 1


def _line_features(line: Column, rarity: Column, similarity: float) -> Column:
    """Hash, size and bitmaps of a line's word set, and its rarest words."""

    def ranked(h: Column) -> Column:
        """A word's number: first its level of rarity, then 48 bits of its hash."""
        return F.shiftleft(F.get(rarity, _group(h)).cast("long"), 48).bitwiseOR(F.shiftrightunsigned(h, 16))

    one = F.lit(1).cast("long")

    def bitmap(words: Column, counts: Callable[[Column], Column]) -> Column:
        """The parity of the words that fall on each of 64 bits; ``counts`` gives 1 for those that take part, else 0."""
        # A shift by any integer goes by its last six bits.
        bit = lambda w: F.call_function("shiftleft", counts(w), F.hash(w))
        return F.aggregate(words, F.lit(0).cast("long"), lambda s, w: s.bitwiseXOR(bit(w)))

    def features(words: Column) -> Column:
        first = F.slice(words, F.lit(1), _first_words(F.size(words), similarity))
        return F.struct(
            F.xxhash64(words).alias("set_hash"),
            F.size(words).alias("size"),
            bitmap(words, lambda w: one).alias("bits"),
            F.when(F.size(words) >= LONG_LINE, bitmap(words, lambda w: w.bitwiseAND(one)))
            .otherwise(F.lit(0).cast("long"))
            .alias("more_bits"),
            F.transform(first, lambda w: w.bitwiseAND(F.lit(2**31 - 1)).cast("int")).alias("words"),
        )

    hashes = F.transform(_split_words(line), lambda w: F.xxhash64(w))
    distinct = F.array_remove(F.array_distinct(hashes), F.xxhash64(F.lit("")))
    return let(F.sort_array(F.transform(distinct, ranked)), features)


def _least_shared(size: Column, other: Column, similarity: float) -> Column:
    """Words that two sets of these sizes must share at least."""
    return F.ceil(similarity / (1 + similarity) * (size + other) - 1e-9)


def _may_match(similarity: float) -> Column:
    """Whether a line (``this``) and an earlier one (``x``) that meet on a word can still match."""
    this, x = (lambda name: F.col(f"this.{name}")), (lambda name: F.col(f"x.{name}"))
    need = _least_shared(this("size"), x("size"), similarity)
    rest = F.least(this("size") - this("at"), x("size") - x("at").bitwiseAND(F.lit(SETTLED - 1)))
    bits, half = this("bits").bitwiseXOR(x("bits")), this("more_bits").bitwiseXOR(x("more_bits"))
    # The second bitmap has half of the words; without it, the first one has the other half.
    differ = F.when(
        F.least(this("size"), x("size")) >= LONG_LINE, F.bit_count(half) + F.bit_count(bits.bitwiseXOR(half))
    ).otherwise(F.bit_count(bits))
    same_text = (x("doc_sig") == this("doc_sig")) & (x("pos") < this("pos"))
    earlier = (x("doc_order") < this("doc_order")) | (
        (x("doc_order") == this("doc_order")) & ((x("doc_sig") < this("doc_sig")) | same_text)
    )
    return earlier & (rest >= need) & (differ <= this("size") + x("size") - 2 * need)


def _posts(heads: DataFrame, shift: Column | int = 0) -> DataFrame:
    """A row for each of the rarest words of each line; ``at`` tells how many rarer ones the line has."""
    return heads.select(*PLACE, *SET[1:], F.lit(shift).alias("shift"), F.posexplode("words").alias("i", "word")).select(
        *PLACE, *SET[1:], (F.col("i") + F.col("shift")).alias("at"), "word"
    )


def _places(met: DataFrame) -> DataFrame:
    """The distinct pairs of places of ``this`` lines and the ``x`` ones they met."""
    return met.select(*[F.col(f"this.{c}") for c in PLACE], *[F.col(f"x.{c}").alias(f"x_{c}") for c in PLACE]).distinct()


def _matched(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The places of the later lines of the pairs that match word by word; ``texts`` has each document's key and text."""
    spark = pairs.sparkSession
    pairs, pairs_path = staged_at(pairs)
    both = F.array(F.struct(*PLACE), F.struct(*[F.col(x).alias(c) for x, c in zip(X_PLACE, PLACE)]))
    needed = (
        pairs.select(F.inline(both))
        .groupBy(F.col("doc_order").alias("of_order"), F.col("doc_sig").alias("of_sig"))
        .agg(F.collect_set("pos").alias("positions"))
    )
    texts = texts.join(
        needed, (F.col("doc_order") == F.col("of_order")) & (F.col("doc_sig") == F.col("of_sig"))
    )
    picked = let(
        F.split("text", "\n"),
        lambda lines: F.transform("positions", lambda p: F.struct(p.alias("pos"), F.get(lines, p).alias("line"))),
    )
    lines, lines_path = staged_at(texts.select("doc_order", "doc_sig", F.inline(picked)).dropDuplicates(PLACE))
    earlier = lines.select(*[F.col(c).alias(f"x_{c}") for c in lines.columns])

    def match(sets: Column) -> Column:
        shared = F.size(F.array_intersect(sets["this"], sets["that"]))
        return shared >= _least_shared(F.size(sets["this"]), F.size(sets["that"]), similarity)

    words = lambda name: F.array_distinct(words_of(F.col(name)))
    alike = let(F.struct(words("line").alias("this"), words("x_line").alias("that")), match)
    found = staged(pairs.join(lines, PLACE).join(earlier, X_PLACE).where(alike).select(*PLACE).distinct())
    remove_staged(spark, pairs_path)
    remove_staged(spark, lines_path)
    return found


def repeated_lines(keyed: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_order, doc_sig, gone``: positions, from 0, of the lines to remove.

    ``keyed`` has the key of each document beside the document itself, as ``doc``.
    """
    docs = keyed.select("doc_order", "doc_sig", F.col("doc.text").alias("text"))
    spark, rarity = docs.sparkSession, word_rarity(docs)
    lines, lines_path = staged_at(
        docs.select("doc_order", "doc_sig", F.posexplode(F.split(docs["text"], "\n")).alias("pos", "line"))
        .where(F.col("line").rlike(r"[^\x20\x09-\x0D]"))
        .select(*PLACE, _line_features(F.col("line"), rarity, similarity).alias("f"))
        .select(*PLACE, "f.*")
    )
    heads, heads_path = staged_at(
        lines.groupBy(*SET).agg(F.min(F.struct(*PLACE, "words")).alias("head")).select(*SET[1:], "head.*")
    )
    copies = staged(lines.select(*PLACE).distinct().join(heads.select(*PLACE), PLACE, "left_anti"))
    remove_staged(spark, lines_path)

    posts = _posts(heads)
    fields = [c for c in posts.columns if c != "word"]
    # The lines of a word pass through as a stream.  Taken column by column, rows are shuffled as they are.
    whole = Window.unboundedPreceding, Window.unboundedFollowing
    of_word = Window.partitionBy("word").orderBy(*PLACE).rowsBetween(*whole)
    met = posts.select(*fields, *[F.first(c).over(of_word).alias(f"x_{c}") for c in fields])
    met = met.select(F.struct(*fields).alias("this"), F.struct(*[F.col(f"x_{c}").alias(c) for c in fields]).alias("x"))
    first_met = met.where(_may_match(similarity))
    settled = _matched(_places(first_met), docs, similarity)
    # Stored, so that what this join shuffles is gone before the posts are shuffled.
    marked, marked_path = staged_at(heads.join(settled.withColumn("settled", F.lit(SETTLED)), PLACE, "left"))
    remove_staged(spark, heads_path)
    # Both sides of this join are the same rows, which Spark then shuffles only once.
    posts = _posts(marked, F.coalesce("settled", F.lit(0)))
    met = posts.alias("this").join(posts.alias("x"), F.col("this.word") == F.col("x.word")).where(_may_match(similarity))
    matched = _matched(_places(met), docs, similarity)
    remove_staged(spark, marked_path)
    return (
        copies.unionAll(settled)
        .unionAll(matched)
        .groupBy("doc_order", "doc_sig")
        .agg(F.collect_set("pos").alias("gone"))
    )


def without_repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` with the lines left in ``text``, and ``n_lines`` and ``n_removed`` beside them."""
    # Three steps join documents on their key, so they are dealt out by it once.
    row = F.struct(*[docs[c] for c in docs.columns]).alias("doc")
    keyed = staged_by(docs.select(row, doc_order(docs), doc_sig(docs)), ["doc_order", "doc_sig"])
    gone = staged(repeated_lines(keyed, similarity))
    joined = keyed.join(gone, ["doc_order", "doc_sig"], "left")
    none = F.array().cast("array<int>")

    def left(lines: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(lines) - 1)
        return F.array_join(
            F.transform(F.array_except(places, "gone"), lambda i: F.get(lines, i)), "\n"
        )

    text = F.when(F.col("gone").isNull(), F.col("doc.text")).otherwise(
        let(F.split("doc.text", "\n"), left)
    )
    size = F.coalesce(F.size(F.split("doc.text", "\n")), F.lit(0))
    return joined.select(
        F.col("doc").withField("text", text).alias("doc"),
        F.when(F.col("doc.text").isNull(), 0).otherwise(size).cast("long").alias("n_lines"),
        F.size(F.coalesce("gone", none)).cast("long").alias("n_removed"),
    )


def cleaned_documents(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` without the lines that earlier ones repeat."""
    return without_repeated_lines(docs, similarity).select("doc.*")


def line_report_job(spark: SparkSession, source: str) -> DataFrame:
    """Lines removed from each document of a source folder, and the text left."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    return without_repeated_lines(docs).select(
        F.col("doc.doc_id").alias("doc_id"), "n_lines", "n_removed", F.col("doc.text").alias("kept_text")
    )
