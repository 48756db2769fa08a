"""Repair the turn structure of conversations with the cheapest edits.

A well-formed conversation has an optional system turn, then user and assistant
in turns; it may also be empty.  Rows can be kept, given another role, or deleted,
and empty turns inserted.  Blank and repeated rows must go; keeping a truncated one
costs extra.

What the edits cost depends only on each row's role and fault, so a conversation is
a short string of symbols, and many share long parts of it.  Pairs of symbols that
recur are replaced by rules (Re-Pair).  Each rule gets one matrix: for every state of
the pattern before and after it, the least cost and the edits that reach it, made from
the matrices of its two halves.  Conversations then multiply few matrices, whatever
their length.  Edits are kept as ropes, trees that share what the halves hold.

Long conversations are read in sorted pieces by many tasks; one task only holds one
letter a row of them.  The repaired rows of one conversation leave one task in order,
as a stream.

Defined cases: a null role or text is one blank; rows of a null ``conv_id`` are one
conversation; rows without a turn come first; rows of equal turn follow in a fixed order
that depends on their contents; repeated rows are duplicates; other columns are ignored;
an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.llm.common import staged

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
WHITE_SPACE = " \t\n\v\f\r"

ROLES = "sua"  # first letters with a place in the pattern; any other role has none
FAULTS = ["none", "blank", "duplicate", "truncated"]
#: States of the pattern: at the start, after the system turn, after a user, after an assistant.
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
COMPLETE = (0, 3)
#: The role, apart from system, that a state asks for.
WANTED = ["user", "user", "assistant", "user"]

Rope = str | tuple
Matrix = dict[tuple[int, int], tuple[int, Rope]]


def symbol(role: int, fault: int) -> str:
    """The letter that stands for a row: A to P."""
    return chr(65 + 4 * role + fault)


def letters(rope: Rope) -> str:
    """The edits of a rope in order."""
    out, rest = [], [rope]
    while rest:
        part = rest.pop()
        if isinstance(part, str):
            out.append(part)
        else:
            rest += [part[1], part[0]]
    return "".join(out)


def _keep_better(found: Matrix, at: tuple[int, int], cost: int, rope: Rope) -> None:
    """Keep the cheaper edits, or of equally cheap ones the first in ASCII order.

    Neither of two equally cheap ones can begin the other: the longer would insert more.
    """
    old = found.get(at)
    if old is None or cost < old[0] or cost == old[0] and letters(rope) < letters(old[1]):
        found[at] = cost, rope


def times(left: Matrix, right: Matrix) -> Matrix:
    """What both do one after the other."""
    found: Matrix = {}
    for (i, k), (cost, rope) in left.items():
        for (k2, j), (more, then) in right.items():
            if k == k2:
                _keep_better(found, (i, j), cost + more, (rope, then))
    return found


def _inserted() -> Matrix:
    """Reaching a state by inserted turns alone."""
    found: Matrix = {}
    for start in range(4):
        state, cost, edits = start, 0, ""
        while (start, state) not in found:
            found[start, state] = cost, edits
            state, cost, edits = NEXT[state, WANTED[state][0]], cost + INSERT, edits + "I"
    return found


INSERTED = _inserted()


def _one_row(role: int, fault: int) -> Matrix:
    """The edits of one row, with turns inserted before it."""
    found: Matrix = {}
    for state in range(4):
        _keep_better(found, (state, state), DELETE, "D")
        if FAULTS[fault] in ("none", "truncated"):
            extra = TRUNCATED if FAULTS[fault] == "truncated" else 0
            _keep_better(found, (state, NEXT[state, WANTED[state][0]]), REROLE + extra, "R")
            kept = NEXT.get((state, ROLES[role])) if role < len(ROLES) else None
            if kept is not None:
                _keep_better(found, (state, kept), extra, "K")
    return times(INSERTED, found)


ROWS = {symbol(r, f): _one_row(r, f) for r in range(4) for f in range(4)}


def pair_up(sequences: list[str]) -> tuple[list[str], dict[str, tuple[str, str]]]:
    """The sequences with recurring pairs replaced, and the pair behind each new symbol, simpler ones first.

    Each round replaces the commonest pairs that have no symbol in common.
    """
    text, rules, code = "\n".join(sequences), {}, 0x100
    while True:
        counts = Counter(zip(text, text[1:]))
        used, least = {"\n"}, 2
        for pair, n in counts.most_common():
            if n < least:
                break
            if used.isdisjoint(pair):
                least = max(least, n // 2)
                used.update(pair)
                rules[chr(code)] = pair
                text = text.replace("".join(pair), chr(code))
                code += 1
        if len(used) == 1:
            return text.split("\n"), rules


def cheapest_edits(sequences: list[str]) -> list[tuple[int, str]]:
    """Cost and edits for each sequence of row symbols."""
    short, rules = pair_up(sequences)
    matrices = dict(ROWS)
    for name, (left, right) in rules.items():
        matrices[name] = times(matrices[left], matrices[right])
    found = []
    for sequence in short:
        so_far: Matrix = {(0, 0): (0, "")}
        for name in sequence:
            so_far = times(so_far, matrices[name])
        ends: Matrix = {}
        for (_, end), (cost, rope) in times(so_far, INSERTED).items():
            if end in COMPLETE:
                _keep_better(ends, (0, 0), cost, rope)
        cost, rope = ends[0, 0]
        found.append((cost, letters(rope)))
    return found


def _id_type(conversations: DataFrame) -> tuple[str, pa.DataType]:
    """The type of conversation ids, for Spark and for Arrow."""
    whole = conversations.schema["conv_id"].dataType.simpleString() in ("tinyint", "smallint", "int", "bigint")
    return ("long", pa.int64()) if whole else ("string", pa.string())


def _rows(conversations: DataFrame) -> DataFrame:
    conv = F.col("conv_id").cast(_id_type(conversations)[0]).alias("conv_id")
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    rows = conversations.select(conv, F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    return rows.withColumn("sig", F.unhex(F.md5(F.concat("role", F.lit("\0"), "text"))))


def _sequences(rows: DataFrame) -> DataFrame:
    """``conv_id, gaps, rows``: the missing turns of each conversation and its row symbols in order."""
    end = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    place = F.position(F.left("role", F.lit(1)), F.lit(ROLES))
    role = F.when((F.col("role") == "") | (place == 0), len(ROLES)).otherwise(place - 1)
    fault = F.when(end == "", 1).when(~end.isin(".", "!", "?"), 3).otherwise(0)
    # Equal rows of one turn become one here, so that many repeats load no task.
    short = staged(
        rows.select("conv_id", "turn", "sig", role.alias("r"), fault.alias("f"))
        .groupBy("conv_id", "turn", "sig", "r", "f")
        .agg(F.count("*").alias("n"))
    )
    order = F.struct(F.col("turn").isNotNull().alias("has"), "turn")
    first = short.groupBy(F.col("conv_id").alias("c"), F.col("sig").alias("s")).agg(F.min(order).alias("first"))
    seen = short.join(first, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("sig") == F.col("s")))
    name = lambda f: F.char(F.lit(65) + 4 * F.col("r") + f)
    again = name(F.when(F.col("f") == 1, 1).otherwise(2))
    here = F.when(order == F.col("first"), name(F.col("f"))).otherwise(again)
    named = seen.select(
        "conv_id", "turn", "sig", F.concat(here, F.repeat(again, (F.col("n") - 1).cast("int"))).alias("names")
    )

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at = TaskContext.get().partitionId(), 0
        for batch in batches:
            out = []
            for conv, rows_ in groupby(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()), lambda r: r[0]):
                out.append((conv, part, at, "".join(r[1] for r in rows_)))
                at += 1
            columns = zip(*out) if out else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [arrow_kind, pa.int64(), pa.int64(), pa.string()])],
                ["conv_id", "part", "at", "names"],
            )

    kind, arrow_kind = _id_type(rows)
    read = (
        named.orderBy("conv_id", F.col("turn").asc_nulls_first(), "sig")
        .select("conv_id", "names")
        .mapInArrow(pieces, f"conv_id {kind}, part long, at long, names string")
    )
    turns = short.groupBy("conv_id", "turn").agg(F.lit(1).alias("one")).groupBy("conv_id")
    gaps = turns.agg((F.max("turn") - F.min("turn") + 1 - F.count("turn")).alias("gaps"))
    piece = F.struct("part", "at", "names")
    both = read.select("conv_id", piece.alias("piece"), F.lit(None).cast("long").alias("gaps")).unionByName(
        gaps.select("conv_id", "gaps"), allowMissingColumns=True
    )
    in_order = F.transform(F.array_sort(F.collect_list("piece")), lambda p: p["names"])
    return both.groupBy("conv_id").agg(
        F.coalesce(F.max("gaps"), F.lit(0)).cast("long").alias("gaps"), F.array_join(in_order, "").alias("rows")
    )


COUNTS = ["blank", "duplicate", "truncated", "illegal", "cost"]


def repair_plans(conversations: DataFrame) -> DataFrame:
    """``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit`` of every conversation.

    ``audit`` has one letter an edit, in order: K keeps a row, R gives it another role,
    D deletes it, I inserts a turn.
    """
    sequences = _sequences(_rows(conversations))
    role_of = {ord(symbol(r, f)): "sua-"[r] for r in range(4) for f in range(4)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(2).to_pylist()
            distinct = sorted(set(rows))
            found = dict(zip(distinct, cheapest_edits(distinct)))
            of_fault = lambda s, f: sum(s.count(symbol(r, f)) for r in range(4))
            facts = {}
            for s in distinct:
                roles = s.translate(role_of)
                legal = sum(roles.count(pair) for pair in ("su", "ua", "au"))
                facts[s] = [*(of_fault(s, f) for f in (1, 2, 3)), max(len(s) - 1, 0) - legal, *found[s]]
            columns = [pa.array([facts[s][i] for s in rows], pa.int64() if i < 5 else pa.string()) for i in range(6)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *columns], ["conv_id", "gaps", *COUNTS, "audit"]
            )

    return sequences.mapInArrow(run, f"conv_id {_id_type(sequences)[0]}, gaps long, {', '.join(f'{c} long' for c in COUNTS)}, audit string")


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Repaired turns in order, each as (role, text); before those of a conversation comes its plan as (None, plan).

    Reads rows sorted by conversation, the plan before the rows.
    """
    edits, at, state = "", 0, 0

    def inserted() -> Iterator[tuple]:
        nonlocal at, state
        while edits[at : at + 1] == "I":
            role = WANTED[state]
            at, state = at + 1, NEXT[state, role[0]]
            yield role, ""

    for batch in batches:
        for row in batch.to_pylist():
            yield from inserted()
            if row["audit"] is not None:
                edits, at, state = row["audit"], 0, 0
                yield None, row
                continue
            if edits[at] != "D":
                role = WANTED[state] if edits[at] == "R" else row["role"]
                state = NEXT[state, role[0]]
                yield role, row["text"]
            at += 1
    yield from inserted()


def _with_plans(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """Plans and rows of each conversation in one task, in order."""
    rows = _rows(conversations)
    return (
        plans.unionByName(rows, allowMissingColumns=True)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.col("audit").isNull(), F.col("turn").asc_nulls_first(), "sig")
        .drop("turn", "sig")
    )


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, place, role, text``: the turns of every conversation after its repair, numbered from 0."""
    plans = repair_plans(conversations).select("conv_id", "audit")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, place, out = None, 0, []
        for role, text in _edited(batches):
            if role is None:
                conv, place = text["conv_id"], 0
                continue
            out.append({"conv_id": conv, "place": place, "role": role, "text": text})
            place += 1
            if len(out) == 1_000:
                yield pa.RecordBatch.from_pylist(out, kinds)
                out = []
        yield pa.RecordBatch.from_pylist(out, kinds)

    id_kind, arrow_kind = _id_type(conversations)
    kinds = pa.schema([("conv_id", arrow_kind), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])
    return _with_plans(conversations, plans).mapInArrow(run, f"conv_id {id_kind}, place long, role string, text string")


def repair_report(conversations: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """The plan of every conversation with ``repaired_sha256``, a hash of its repaired ``role:text`` lines.

    Conversations of ``expected`` (column ``conv_id``) that have no rows are reported as empty.
    """
    plans = staged(repair_plans(conversations))
    if expected is not None:
        known = plans.select(F.col("conv_id").alias("known"))
        empty = expected.select("conv_id").distinct().join(known, F.col("conv_id").eqNullSafe(F.col("known")), "left_anti")
        zeros = [F.lit(0).cast("long").alias(c) for c in ["gaps", *COUNTS]]
        plans = plans.unionByName(empty.select("conv_id", *zeros, F.lit("").alias("audit")))
    names = ["conv_id", "gaps", *COUNTS, "audit"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, plan, digest, joint = [], None, None, b""
        for role, text in _edited(batches):
            if role is not None:
                digest.update(joint + f"{role}:{text}".encode())
                joint = b"\n"
                continue
            if plan:
                out.append(plan | {"repaired_sha256": digest.hexdigest()})
            plan, digest, joint = {k: text[k] for k in names}, hashlib.sha256(), b""
            if len(out) == 10_000:
                yield pa.RecordBatch.from_pylist(out, kinds)
                out = []
        if plan:
            out.append(plan | {"repaired_sha256": digest.hexdigest()})
        yield pa.RecordBatch.from_pylist(out, kinds)

    id_kind, arrow_kind = _id_type(conversations)
    numbers = names[1:-1]
    kinds = pa.schema(
        [("conv_id", arrow_kind), *((k, pa.int64()) for k in numbers), ("audit", pa.string()), ("repaired_sha256", pa.string())]
    )
    schema = f"conv_id {id_kind}, {', '.join(f'{k} long' for k in numbers)}, audit string, repaired_sha256 string"
    return _with_plans(conversations, plans).mapInArrow(run, schema)
