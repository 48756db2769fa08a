import hashlib
import heapq
import random
import re
from collections import defaultdict

from tablewise.llm import dialogue

SCHEMA = "conv_id long, turn long, role string, text string, part int, sig string, audit string"
WHITE = r"[\x20\x09-\x0D]"


def plain(rows):
    """Report of one conversation by a search over single edits; ``rows`` are (turn, role, text) in order."""
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    faults, seen = [], set()
    for _, role, text in rows:
        bare = re.sub(WHITE, "", text)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    heap, done = [(0, "", 0, ())], set()
    while True:
        cost, audit, at, turns = heapq.heappop(heap)
        roles = "".join(r[:1] for r, _ in turns)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            break
        if (at, roles[-1:]) in done:  # the last role tells the state; cheaper and earlier edits come first
            continue
        done.add((at, roles[-1:]))
        steps = [("I", INS, (r, ""), 0) for r in ("user", "assistant")]
        if at < len(rows):
            _, role, text = rows[at]
            steps.append(("D", 4, None, 1))
            if faults[at] not in ("blank", "duplicate"):
                more = 3 if faults[at] == "truncated" else 0
                steps += [("K", more, (role, text), 1)] + [("R", 3 + more, (r, text), 1) for r in ("user", "assistant")]
        for edit, price, turn, used in steps:
            new = turns if turn is None else (*turns, turn)
            if turn is None or turn[0] and re.fullmatch("s?(ua)*u?", "".join(r[:1] for r, _ in new)):
                heapq.heappush(heap, (cost + price, audit + edit, at + used, new))
    known = {t for t, _, _ in rows if t is not None}
    gaps = max(known) - min(known) + 1 - len(known) if known else 0
    pairs = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    text = "\n".join(f"{r}:{x}" for r, x in turns)
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, pairs, cost, audit, hashlib.sha256(text.encode()).hexdigest()), list(turns)


INS = 3


# The turns below are made up for these tests.
def made_up(seed, conversations=120):
    rng = random.Random(seed)
    rows = []
    for conv in range(conversations):
        for turn in range(rng.choice([1, 2, 5, 9, 14])):
            role = rng.choice(["system", "user", "assistant", "user", "assistant", "tool", "", None])
            text = rng.choice(["Yes.", "No!", "Why", "", " \n", None, "So?\t", "a.\nb", f"It is {turn}."])
            rows.append((conv, 2 * turn if conv % 3 else turn, role, text, 1, "x", "y"))
            if rng.random() < 0.1:
                rows.append(rows[-1])
    return rows


def test_repairs_match_a_search_over_edits(spark):
    rows = made_up(1) + [(None, None, "user", "No turn", 1, "x", "y"), (None, None, "user", "No turn", 1, "x", "y")]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    by_conv = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        by_conv[conv].append((turn, role, text))
    for turns in by_conv.values():
        turns.sort(key=lambda r: (r[0] is not None, r[0] or 0))
    want = {conv: plain(turns) for conv, turns in by_conv.items()}
    expected = spark.createDataFrame([(5,), (5,), (900,), (None,)], "conv_id long")
    got = {r[0]: tuple(r[1:]) for r in dialogue.repair_report(table, expected).collect()}
    empty = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert got == {conv: report for conv, (report, _) in want.items()} | {900: empty}
    turns = defaultdict(list)
    for r in dialogue.repaired_turns(table).orderBy("conv_id", "place").collect():
        assert r.place == len(turns[r.conv_id])
        turns[r.conv_id].append((r.role, r.text))
    assert turns == {conv: repaired for conv, (_, repaired) in want.items() if repaired}


def test_long_conversation_is_read_in_pieces(spark):
    long = spark.range(60_000).selectExpr(
        "'c' as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat('It is ', id, '.') as text"
    )
    again = long.limit(1).crossJoin(spark.range(3)).drop("id")
    row = dialogue.repair_report(long.unionAll(again)).first()
    assert (row.duplicate, row.cost, row.illegal) == (3, 12, 3)
    assert row.audit == "K" + "D" * 3 + "K" * 59_999


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert dialogue.repair_report(none).count() == 0 and dialogue.repaired_turns(none).count() == 0


def test_recurring_pairs_become_rules():
    sequences = ["EIEIEIEI", "EIEI", "AEIEI", "M", ""]
    short, rules = dialogue.pair_up(sequences)

    def spelled(s):
        return "".join(spelled("".join(rules[c])) if c in rules else c for c in s)

    assert [spelled(s) for s in short] == sequences and rules and max(map(len, short)) < 4
