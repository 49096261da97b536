"""Repair the order of turns in conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn.  Every turn is kept (K, free), given the role
user or assistant (R, 2) or deleted (D, 3); an empty user or assistant turn may
be inserted anywhere (I, 2).  Blank turns and repeats of an earlier turn must be
deleted, and a turn whose text breaks off costs 1 more unless it is deleted.
Among equally cheap repairs the one whose edits spell the least string wins.

The search is a Viterbi pass over four states (nothing yet, or the last role),
split into chunks so that one huge conversation keeps many tasks busy:

1. Every chunk runs backwards from a speculative vector of costs.  Fix-up
   passes rerun it from each other vector that can follow a chunk, only until
   their costs differ from the first pass by a constant; from there on the
   first pass holds.
2. The chunks of a conversation are stitched: the costs behind each chunk from
   the last to the first, then the state before each from the first to the last.
3. Each chunk traces its edits forward along the now exact backward costs.

Turns are ordered by ``turn`` (nulls first), then role and text.  Null roles and
texts, and a null ``conv_id``, count as one space.  Other columns are ignored.
An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.llm.common import BLANKS, kept

#: A chunk holds at most 2^CHUNK_BITS turns.
CHUNK_BITS = 12

SOUND, TRUNCATED, REPEATED, BLANK = range(4)

#: States: 0 nothing yet, 1 system, 2 user, 3 assistant.  The state a role leads to, where it may follow.
FOLLOWS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: The user or assistant turn that may follow each state.
FILL = (2, 2, 3, 2)
ROLE_OF = " sua"
#: Costs of ending in each state, and the turns to insert there.
END = (0, 4, 2, 0)
TAIL = ("", "ua", "a", "")
ALIKE = (0, 1, 2, 3)


@cache
def step(role: str, fault: int, after: tuple[int, ...]) -> tuple[tuple[int, ...], int, tuple[tuple[str, str, int], ...]]:
    """Costs before a turn from those after it, less their minimum; the minimum; and (edits, roles, next state) per state."""
    ways = []
    for state in range(4):
        way = [("D", 3 + after[state], state)]
        if fault in (SOUND, TRUNCATED):
            way.append(("R", 2 + fault + after[FILL[state]], FILL[state]))
            if role in FOLLOWS[state]:
                way.append(("K", fault + after[FOLLOWS[state][role]], FOLLOWS[state][role]))
        ways.append(way)
    costs = [min(cost for _, cost, _ in way) for way in ways]
    for _ in range(3):
        costs = [min(cost, 2 + costs[FILL[state]]) for state, cost in enumerate(costs)]
    moves = []
    for state in range(4):
        edits = roles = ""
        while not edits or edits[-1] == "I":
            letter, _, to = min(way for way in [*ways[state], ("I", 2 + costs[FILL[state]], FILL[state])] if way[1] == costs[state])
            edits, roles, state = edits + letter, roles + ("-" if letter == "D" else ROLE_OF[to]), to
        moves.append((edits, roles, state))
    least = min(costs)
    return tuple(cost - least for cost in costs), least, tuple(moves)


@cache
def endings() -> tuple[tuple[int, ...], ...]:
    """Every vector of costs, less its minimum, that can stand behind a chunk."""
    found = [END]
    for after in found:
        for role in "sua-":
            for fault in (SOUND, TRUNCATED, BLANK):
                before = step(role, fault, after)[0]
                if before not in found:
                    found.append(before)
    return tuple(found)


def summary(roles: str, faults: list[int]) -> list[int]:
    """For each of ``endings()``: the vector before the chunk, the cost added, and the state each state leads to."""
    known, turns = endings(), list(zip(roles, faults))
    vectors, moves, least = [known[0]], [], [0]
    for role, fault in reversed(turns):
        before, low, move = step(role, fault, vectors[-1])
        vectors.append(before)
        moves.append(move)
        least.append(low)
    vectors.reverse(), moves.reverse(), least.reverse()
    reached, spent = [ALIKE], [0]
    for move, low in zip(moves, least):
        reached.append(tuple(move[state][2] for state in reached[-1]))
        spent.append(spent[-1] + low)
    out = [known.index(vectors[0]), spent[-1], *reached[-1]]
    for ending in known[1:]:
        costs, total, leads, at = ending, 0, ALIKE, len(turns)
        while at and costs != vectors[at]:
            at -= 1
            costs, low, move = step(*turns[at], costs)
            total, leads = total + low, tuple(leads[to] for _, _, to in move)
        # From here to the front the first pass holds.
        front = vectors[0] if at else costs
        out += [known.index(front), total + spent[at], *(leads[state] for state in reached[at])]
    return out


def stitch(summaries: list[list[int]]) -> tuple[int, list[tuple[int, int]], int]:
    """Total cost, (vector behind, state before) of each chunk, and the last state."""
    behind, ending, total = [], 0, 0
    for one in reversed(summaries):
        behind.append(ending)
        total += one[6 * ending + 1]
        ending = one[6 * ending]
    state, plan = 0, []
    for one, ending_of in zip(summaries, reversed(behind)):
        plan.append((ending_of, state))
        state = one[6 * ending_of + 2 + state]
    return total + endings()[ending][0], plan, state


def trace(roles: str, faults: list[int], ending: int, state: int, last: bool) -> list[tuple[str, str]]:
    """(edits, roles) of every turn of a chunk; inserts behind the last turn belong to it."""
    moves, costs = [], endings()[ending]
    for role, fault in zip(reversed(roles), reversed(faults)):
        costs, _, move = step(role, fault, costs)
        moves.append(move)
    out = []
    for move in reversed(moves):
        edits, given, state = move[state]
        out.append((edits, given))
    if last:
        out[-1] = out[-1][0] + "I" * len(TAIL[state]), out[-1][1] + TAIL[state]
    return out


def _ordered(conversations: DataFrame) -> DataFrame:
    """Turns with a stored position ``at`` that rises within each conversation, spread evenly over tasks."""
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    turns = conversations.select(text("conv_id"), "turn", text("role"), text("text")).withColumn("_copy", F.monotonically_increasing_id())
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text", "_copy"]
    ranged = turns.repartitionByRange(*order).sortWithinPartitions(*order).drop("_copy")
    return kept(ranged.withColumn("at", F.monotonically_increasing_id()), "ordered-turns")


def _fault(text: Column, first: Column) -> Column:
    ink = F.rtrim(text, F.lit(BLANKS))
    return F.when(ink == "", BLANK).when(~first, REPEATED).when(~F.right(ink, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)


def _chunks(ordered: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(narrow turns with role initial and fault, their chunks)."""
    turns = ordered.withColumn("digest", F.sha2("text", 256))
    first = turns.groupBy("conv_id", "role", "digest").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    # Positions are unique, so no key of this join is hot.
    marked = ordered.join(first, "at", "left")
    initial = F.left("role", F.lit(1))
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise("-")
    marked = kept(marked.select("conv_id", "turn", "at", role.alias("role"), _fault(F.col("text"), F.coalesce("first", F.lit(False))).alias("fault")), "marked-turns")
    listed = F.array_sort(F.collect_list(F.struct("at", "role", "fault")))
    chunks = marked.groupBy("conv_id", F.shiftright("at", CHUNK_BITS).alias("chunk")).agg(listed.alias("turns"))
    return marked, chunks.select("conv_id", "chunk", F.col("turns.at").alias("at"), F.array_join("turns.role", "").alias("roles"), F.col("turns.fault").alias("faults"))


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [summary(roles, faults) for roles, faults in zip(batch["roles"].to_pylist(), batch["faults"].to_pylist())]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.int32()))], names=[*batch.schema.names, "summary"])


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("chunk", pa.int64()), ("ending", pa.int32()), ("state", pa.int32()), ("last", pa.bool_()), ("cost", pa.int64()), ("illegal", pa.int64())]))
    for batch in batches:
        plans = []
        for chunks in batch["chunks"].to_pylist():
            cost, plan, _ = stitch([one["summary"] for one in chunks])
            edges = [(a["tail"], b["head"]) for a, b in zip(chunks, chunks[1:])]
            broken = [_broken(a + b) for a, b in edges] + [0]
            plans.append([
                {"chunk": one["chunk"], "ending": ending, "state": state, "last": n == len(chunks) - 1, "cost": 0 if n else cost, "illegal": one["illegal"] + broken[n]}
                for n, (one, (ending, state)) in enumerate(zip(chunks, plan))
            ])
        yield pa.RecordBatch.from_arrays([batch["conv_id"], pa.array(plans, kind)], names=["conv_id", "plan"])


def _broken(roles: str) -> int:
    """Neighbouring roles other than system-user, user-assistant and assistant-user."""
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for one in batch.to_pylist():
            edits, roles = zip(*trace(one["roles"], one["faults"], one["ending"], one["state"], one["last"]))
            yield pa.RecordBatch.from_pydict({"at": one["at"], "edits": edits, "roles": roles})


def plan_repairs(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The turns with their edits, and the figures of every conversation.

    Turns: conv_id, at (their order), turn, role, text, edits, and ``repaired``,
    the turns (role, text) that take the place of each.  Figures: conv_id, gaps
    in the turn numbers, blank, duplicate, truncated, illegal neighbours, cost.
    """
    ordered = _ordered(conversations)
    marked, chunks = _chunks(ordered)
    summed = kept(chunks.mapInArrow(_summaries, "conv_id string, chunk long, at array<long>, roles string, faults array<int>, summary array<int>"), "chunk-costs")
    pairs = F.filter(F.sequence(F.lit(1), F.length("roles")), lambda i: (i > 1) & ~F.substring("roles", i - 1, F.lit(2)).isin("su", "ua", "au"))
    ends = F.struct("chunk", "summary", F.left("roles", F.lit(1)).alias("head"), F.right("roles", F.lit(1)).alias("tail"), F.size(pairs).alias("illegal"))
    # One small row per 4,096 turns.
    plans = summed.groupBy("conv_id").agg(F.array_sort(F.collect_list(ends)).alias("chunks")).mapInArrow(
        _plans, "conv_id string, plan array<struct<chunk: long, ending: int, state: int, last: boolean, cost: long, illegal: long>>"
    )
    plans = kept(plans.select("conv_id", F.inline("plan")), "chunk-plans")
    edits = summed.drop("summary").join(plans, ["conv_id", "chunk"]).select("at", "roles", "faults", "ending", "state", "last").mapInArrow(_edits, "at long, edits string, roles string")

    full = F.create_map(F.lit("u"), F.lit("user"), F.lit("a"), F.lit("assistant"))

    def turn(i: Column) -> Column:
        edit, role = F.substring("edits", i, F.lit(1)), F.substring("roles", i, F.lit(1))
        return F.struct(edit.alias("edit"), F.when(edit == "K", F.col("role")).otherwise(full[role]).alias("role"), F.when(edit == "I", "").otherwise(F.col("text")).alias("text"))

    made = F.filter(F.transform(F.sequence(F.lit(1), F.length("edits")), turn), lambda one: one["edit"] != "D")
    repaired = F.transform(made, lambda one: F.struct(one["role"].alias("role"), one["text"].alias("text")))
    turns = ordered.join(edits, "at").select("conv_id", "at", "turn", "role", "text", "edits", repaired.alias("repaired"))

    faults = [F.count_if(F.col("fault") == kind).alias(name) for name, kind in (("blank", BLANK), ("duplicate", REPEATED), ("truncated", TRUNCATED))]
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long")
    costs = plans.groupBy("conv_id").agg(F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"))
    return turns, marked.groupBy("conv_id").agg(gaps.alias("gaps"), *faults).join(costs, "conv_id")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest each conversation as its chunks stream by, one batch in memory at a time."""
    owner, audit, digest, begun = None, [], hashlib.sha256(), False

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"conv_id": [owner], "audit": ["".join(audit)], "repaired_sha256": [digest.hexdigest()]})

    for batch in batches:
        for conv, edits, text in zip(*(batch[name].to_pylist() for name in ("conv_id", "edits", "text"))):
            if conv != owner:
                if owner is not None:
                    yield done()
                owner, audit, digest, begun = conv, [], hashlib.sha256(), False
            audit.append(edits)
            if text is not None:
                digest.update(b"\n" * begun + text.encode())
                begun = True
    if owner is not None:
        yield done()


def repair_report(conversations: DataFrame) -> DataFrame:
    """Figures of every conversation with its edits (``audit``) and the SHA-256 of its repaired ``role:text`` lines."""
    turns, figures = plan_repairs(conversations)
    lines = F.transform("repaired", lambda one: F.concat(one["role"], F.lit(":"), one["text"])).alias("lines")
    # A digest needs its text in order, so a conversation is joined up in chunks before they meet.
    chunks = turns.groupBy("conv_id", F.shiftright("at", CHUNK_BITS).alias("chunk")).agg(F.array_sort(F.collect_list(F.struct("at", "edits", lines))).alias("turns"))
    made = F.flatten("turns.lines")
    joined = chunks.select("conv_id", "chunk", F.array_join("turns.edits", "").alias("edits"), F.when(F.size(made) > 0, F.array_join(made, "\n")).alias("text"))
    streamed = joined.repartition("conv_id").sortWithinPartitions("conv_id", "chunk").drop("chunk")
    return figures.join(streamed.mapInArrow(_digests, "conv_id string, audit string, repaired_sha256 string"), "conv_id")
