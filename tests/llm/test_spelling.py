import random
import re
from collections import Counter

from tablewise.llm import spelling


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain(words):
    counts = {w: n for w, n in Counter(words).items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 10 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted(
        (w, form[w], root(w), n, len(near[w]), counts[form[w]] if form[w] else None) for w, n in counts.items()
    ), near


def test_variants_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 20)  # blocks of several parts
    rng = random.Random(5)
    words = []
    for _ in range(60):
        word = "".join(rng.choice("aenrstcdöÿéxk") for _ in range(rng.randint(7, 9)))
        words += [word] * rng.choice([2, 30, 400])
        for _ in range(6):
            i, letter = rng.randrange(len(word)), rng.choice("aeéz")
            slip = rng.choice([word[:i] + word[i + 1 :], word[:i] + letter + word[i:], word[:i] + letter + word[i + 1 :]])
            words += [slip] * rng.choice([1, 2, 25])
    words += ["a" * 3000] * 40 + ["a" * 2999] * 3 + ["short"] * 9
    # A chain: each word is ten times as common as the one before.
    chain = ["chainaaa", "chainaab", "chainabb", "chainbbb"]
    words += [w for i, w in enumerate(chain) for _ in range(2 * 10**i)]
    table = spark.createDataFrame([(w, "x") for w in words], "word string, part string").repartition(4)
    want, near = plain(words)
    assert sorted(map(tuple, spelling.variants(table).collect())) == want
    assert sum(map(len, near.values())) > 100
    assert spelling.variants(table.limit(0)).count() == 0


def test_long_words_of_whole_texts(make_docs):
    text = "Überraschung ÉCLAIRÉE×ab abcdef ABCDEFG1hijklmn" + " x" * 50_000 + " lastword"
    docs = make_docs([(1, text), (2, None), (3, ""), (1, "lastword")])
    got = sorted(tuple(r) for r in spelling.long_words(docs).collect())
    upper = {i: i + 32 for i in range(65, 91)}
    want = sorted((i, w.translate(upper)) for i, t in [(1, text), (1, "lastword")] for w in re.findall("[A-Za-zÀ-ÿ]+", t) if len(w) >= 7)
    assert got == want and len(got) == 6
