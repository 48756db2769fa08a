from collections import Counter

import re

from tablewise.llm import host_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measured(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(covered),
        len(words) < 10 or 100 * len(covered) > 20 * len(words),
    )


ODD_TEXTS = [
    None, "", " \n\t", "one", "a b c d e", "a a a a a a a a a a a a", "x\n\nx\n x\nx | <b>",
    "un été ñandú 😀   fin " * 3, "w1 w2 w3 w4 w5 w6 w1 w2 w3 w4 w5 w7 w8 w9 w2 w3 w4 w5 w7",
    " ".join(f"v{i % 997}" for i in range(5000)),
]


def test_measures_match_plain_counts(make_docs, odd_docs):
    rows = [(i, t) for i, t in enumerate(ODD_TEXTS)]
    docs = make_docs(rows).unionByName(odd_docs)
    texts = {r.doc_id: r.text for r in make_docs(rows).collect()}
    got = host_rules.quality_report(make_docs(rows)).collect()
    assert len(got) == len(rows)
    for r in got:
        assert tuple(r)[1:7] == measured(texts[r.doc_id]), texts[r.doc_id]
    want = Counter((r.doc_id, *measured(r.text)) for r in docs.collect())
    assert Counter(tuple(r)[:7] for r in host_rules.quality_report(docs).collect()) == want


def test_hosts_that_mostly_fail_lose_their_good_documents(make_docs):
    good = " ".join(f"word{i}" for i in range(12))
    rows = [(i, "bad", "junk.example") for i in range(60)] + [(100, good, "junk.example")]
    rows += [(200 + i, good, "fine.example") for i in range(50)] + [(300, "bad", "fine.example")]
    rows += [(400, good, None), (401, good, None)]
    docs = make_docs(rows)
    kept = {r.doc_id for r in host_rules.quality_report(docs).where("kept").collect()}
    assert kept == {*range(200, 250), 400, 401}
    assert {r.doc_id for r in host_rules.keep_good_documents(docs).collect()} == kept
    assert host_rules.keep_good_documents(docs).columns == docs.columns


def test_empty_table(make_docs):
    assert host_rules.quality_report(make_docs([])).count() == 0
    assert host_rules.keep_good_documents(make_docs([])).count() == 0
