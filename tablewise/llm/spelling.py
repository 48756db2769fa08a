"""Group spelling variants: words that one typing slip turns into a much commoner word.

Words are compared by how often each letter occurs in them.  One letter put in,
left out or replaced moves a word's letter counts by a squared distance of two at
most, and the distances of whole blocks of words are one matrix product.  A block
holds words of one length that take equally many letters from each of a few
letter classes, so that only neighbouring blocks need to meet, and no more than
``BLOCK_WORDS`` words.  What passes is verified letter by letter.

Defined cases: null or empty texts have no words; words of any length are
compared whole; of equally common near words the first in code-point order
counts; repeated rows count as further occurrences; an empty table gives an empty
result.
"""

from __future__ import annotations

import math
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewise.llm.common import staged

LETTERS = r"A-Za-zÀ-ÿ"
LEAST_LETTERS = 7
LEAST_COUNT = 2
#: A form is at least so many times as common as its variants.
COMMONER = 10
BLOCK_WORDS = 4_096
#: Letters by class; all others are one more class.
CLASSES = ["aeiouAEIOU", "nrstNRST", "cdhlmCDHLM"]
#: Candidate pairs verified at once, in letters.
VERIFIED_LETTERS = 1 << 24

KEY = ["length", *[f"of_{i}" for i in range(len(CLASSES))]]
FOUND = "word string, near long, near_n long, near_word string"


def long_words(docs: DataFrame, least: int = LEAST_LETTERS) -> DataFrame:
    """``doc_id, word``: every run of letters that is long enough, with A-Z in lower case."""
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{least},}}"), F.lit(0))
    upper = "".join(map(chr, range(65, 91)))
    word = F.col("run")
    lowered = F.when(word.rlike("[A-Z]"), F.translate(word, upper, upper.lower())).otherwise(word)
    return docs.select("doc_id", F.explode(runs).alias("run")).select("doc_id", lowered.alias("word"))


def _moves() -> list[tuple[int, ...]]:
    """How one edit moves a block key, each pair of blocks in one direction only."""
    size = len(CLASSES)
    one = [tuple(int(i == c) for i in range(size)) for c in range(size + 1)]  # the last class has no column
    replaced = {tuple(b - a for a, b in zip(x, y)) for x, y in product(one, one)}
    return [(0, *m) for m in sorted(replaced) if m >= (0,) * size] + [(1, *m) for m in one]


def _letters(words: list[str]) -> np.ndarray:
    """Equally long words as rows of code points."""
    return np.array(words, dtype=np.str_).view(np.uint32).reshape(len(words), -1)


def _one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of ``a`` turn into those of ``b`` by one replaced letter, or one more if ``b`` is longer."""
    size = a.shape[1]
    if b.shape[1] == size:
        return (a != b).sum(axis=1) == 1
    # Up to some place the words agree, and after it they agree one letter on.
    start = a != b[:, :size]
    same = np.where(start.any(axis=1), start.argmax(axis=1), size)
    rest = (a != b[:, 1:])[:, ::-1]
    last = np.where(rest.any(axis=1), size - rest.argmax(axis=1), 0)
    return last <= same


def near_pairs(left: list[str], right: list[str] | None) -> tuple[np.ndarray, np.ndarray]:
    """Places of the pairs one edit apart: of ``left`` and ``right``, or within ``left`` if that is None."""
    a = _letters(left)
    b = a if right is None else _letters(right)
    codes = np.unique(np.concatenate([np.unique(a), np.unique(b)]))
    # Whole numbers are exact in single precision up to 2 ** 24.
    kind = np.float32 if b.shape[1] < 1_000 else np.float64

    def counted(rows: np.ndarray) -> np.ndarray:
        at = np.searchsorted(codes, rows) + np.arange(len(rows))[:, None] * len(codes)
        return np.bincount(at.ravel(), minlength=len(rows) * len(codes)).reshape(len(rows), -1).astype(kind)

    ca, cb = counted(a), counted(b)
    norm_a, norm_b = (ca**2).sum(axis=1), (cb**2).sum(axis=1)
    one = lambda rows: np.ones(len(rows), kind)
    # Gives 2ab - aa - bb, the squared distance with its sign turned.
    gram = np.column_stack([2 * ca, -norm_a, -one(ca)]) @ np.column_stack([cb, one(cb), norm_b]).T
    i, j = np.nonzero(gram >= -2)
    if right is None:
        i, j = i[i < j], j[i < j]
    step = max(1, VERIFIED_LETTERS // b.shape[1])
    near = [_one_edit(a[i[k : k + step]], b[j[k : k + step]]) for k in range(0, len(i), step)]
    near = np.concatenate(near) if near else np.zeros(0, bool)
    return i[near], j[near]


def _compare(group: pa.Table) -> pa.Table:
    """For each word of a pair of blocks: its near words there, and the commonest of them."""
    second = group["second"].to_numpy()
    order = np.argsort(second, kind="stable")
    words = group["word"].take(pa.array(order)).to_pylist()
    counts = group["n"].to_numpy()[order]
    cut = len(words) - int(second.sum())
    alone = bool(group["alone"][0].as_py())
    if alone or 0 < cut < len(words):
        i, j = near_pairs(words[:cut], None if alone else words[cut:])
        j = j if alone else j + cut
    else:
        i = j = np.zeros(0, np.int64)
    of, near = np.concatenate([i, j]), np.concatenate([j, i])
    by_word = np.empty(len(words), np.int64)
    by_word[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
    best = np.lexsort([by_word[near], -counts[near], of])
    who, first, many = np.unique(of[best], return_index=True, return_counts=True)
    most = near[best][first]
    text = pa.array(words, pa.string())
    return pa.table(
        {"word": text.take(pa.array(who)), "near": many, "near_n": counts[most], "near_word": text.take(pa.array(most))}
    )


def _near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, best``: how many words are near, and the commonest of them."""
    of_class = [F.regexp_count("word", F.lit(f"[{c}]")).alias(k) for c, k in zip(CLASSES, KEY[1:])]
    keyed = words.select("word", "n", F.length("word").alias("length"), *of_class)
    blocks = staged(keyed.groupBy(*KEY).agg(F.ceil(F.count("*") / BLOCK_WORDS).cast("int").alias("parts")))
    moves = F.explode(F.array(*[F.array(*map(F.lit, m)) for m in _moves()]))
    to = blocks.select(*[F.col(k).alias(f"to_{k}") for k in KEY], F.col("parts").alias("to_parts"))
    numbers = lambda parts: F.explode(F.sequence(F.lit(0), F.col(parts) - 1))
    key = lambda side: F.struct(*[F.col(f"{side}{k}").alias(k) for k in KEY], F.col(f"{side}part").alias("part"))
    pairs = (
        blocks.select("*", moves.alias("move"))
        .join(to, [F.col(k) + F.col("move")[i] == F.col(f"to_{k}") for i, k in enumerate(KEY)])
        .select("*", numbers("parts").alias("part"))
        .select("*", numbers("to_parts").alias("to_part"))
        .select(key("").alias("x"), key("to_").alias("y"))
        # Parts of one block meet once.
        .where("struct(x.length, x.of_0, x.of_1, x.of_2) <> struct(y.length, y.of_0, y.of_1, y.of_2) or x.part <= y.part")
    )
    alone = F.col("x") == F.col("y")
    side = lambda block, second: F.struct(F.col(block).alias("block"), F.lit(second).alias("second"))
    places = pairs.select(
        F.struct("x", "y").alias("pair"),
        alone.alias("alone"),
        F.explode(F.when(alone, F.array(side("x", 0))).otherwise(F.array(side("x", 0), side("y", 1)))).alias("s"),
    ).select(F.xxhash64("pair.x", "pair.y").alias("pair"), "alone", "s.second", "s.block.*")
    parted = keyed.join(blocks, KEY).withColumn("part", F.pmod(F.hash("word"), "parts"))
    return (
        parted.join(places, [*KEY, "part"])
        .select("pair", "alone", "second", "word", "n")
        .groupBy("pair")
        .applyInArrow(_compare, FOUND)
        .groupBy(F.col("word").alias("of"))
        .agg(F.sum("near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near_word").alias("word"))).alias("best"))
    )


def _roots(forms: DataFrame, most: int) -> DataFrame:
    """``of, root``: the last form that each word's forms lead to.

    Every step leads to a word ``COMMONER`` times as common, so the steps are few;
    each pass doubles those followed.
    """
    steps = math.log(max(most, 1), COMMONER) + 1
    for _ in range(math.ceil(math.log2(steps))):
        then = forms.select(F.col("of").alias("root"), F.col("root").alias("next"))
        forms = staged(forms.join(then, "root", "left").select("of", F.coalesce("next", "root").alias("root")))
    return forms


def variants(words: DataFrame, least: int = LEAST_LETTERS) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of the distinct words of column ``word``, one row per occurrence."""
    long_enough = words.where(F.length("word") >= least).groupBy("word").agg(F.count("*").alias("n"))
    counted = staged(long_enough.where(F.col("n") >= LEAST_COUNT))
    best: Column = F.when(-F.col("best.n") >= COMMONER * F.col("n"), F.col("best"))
    found = staged(
        counted.join(_near_words(counted), F.col("word") == F.col("of"), "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            best["word"].alias("form"),
            (-best["n"]).alias("form_n"),
        )
    )
    forms = found.where("form is not null").select(F.col("word").alias("of"), F.col("form").alias("root"))
    roots = _roots(forms, counted.agg(F.max("n")).first()[0] or 1)
    return found.join(roots, F.col("word") == F.col("of"), "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
