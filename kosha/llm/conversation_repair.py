"""Cheapest repair of damaged conversations, also of very long ones.

A sound conversation is an optional system turn and then pairs of a user and an assistant turn.
The cheapest way to make one out of the turns that are there is a shortest path through four
states. Long conversations are cut into chunks that are solved at the same time: each starts
from a guessed cost vector, and is solved again from its neighbour's one until the two differ
only by a constant, which no decision depends on. That usually takes a few turns, so a chunk's
result hardly ever hangs on its neighbour's. The edits are then read off the costs, chunk by
chunk in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from kosha.session import stored

DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3

# A turn's role by its initial; 0 is any other. The state after a turn has the same number, and
# state 0 is the start.
INITIALS = {"s": 1, "u": 2, "a": 3}
FOLLOWERS = ({1, 2}, {2}, {3}, {2})
WANTED = (2, 2, 3, 2)  # the role to insert in each state, or to change a turn to
ROLES = {2: "user", 3: "assistant"}
SOUND, CUT_SHORT, BLANK, REPEATED = range(4)

SPACES = " \t\n\x0b\x0c\r"
CHUNK_BYTES = 1 << 22
Costs = tuple[int, ...]


def _with_inserts(costs: list[int]) -> list[int]:
    """Costs where turns may also be inserted first."""
    for _ in WANTED:
        costs = [min(c, INSERT + costs[WANTED[q]]) for q, c in enumerate(costs)]
    return costs


def _relative(costs: list[int]) -> Costs:
    return tuple(c - min(costs) for c in costs)


# What is still to pay after the last turn: only the start and an assistant turn may end it.
END = _relative(_with_inserts([0, 1 << 20, 1 << 20, 0]))


def _options(turn: int, after: Costs, state: int) -> list[tuple[str, int, int]]:
    """What can be done to a turn: edit, cost from there to the end, next state."""
    role, fault = turn % 4, turn // 4
    found = [("D", DELETE + after[state], state)]
    if fault < BLANK:
        extra = TRUNCATED if fault == CUT_SHORT else 0
        found.append(("R", REROLE + extra + after[WANTED[state]], WANTED[state]))
        if role in FOLLOWERS[state]:
            found.append(("K", extra + after[role], role))
    return found


@lru_cache(1 << 16)
def _costs(turn: int, after: Costs) -> list[int]:
    """The cost from before a turn to the end, for each state."""
    return _with_inserts([min(c for _, c, _ in _options(turn, after, q)) for q in range(4)])


@lru_cache(1 << 16)
def _before(turn: int, after: Costs) -> Costs:
    return _relative(_costs(turn, after))


@lru_cache(1 << 16)
def _edits(turn: int, after: Costs, state: int) -> tuple[str, tuple[int, ...]]:
    """The ASCII-least of the cheapest edits up to and including a turn, and the states they lead to."""
    costs, audit, states = _costs(turn, after), "", ()
    while audit[-1:] in ("", "I"):
        choices = sorted([*_options(turn, after, state), ("I", INSERT + costs[WANTED[state]], WANTED[state])])
        edit, _, state = next(c for c in choices if c[1] == costs[state])
        audit, states = audit + edit, (*states, state)
    return audit, states


def _start_costs(turns: bytes, after: Costs, known: tuple[Costs, Costs] | None = None) -> Costs:
    """The relative costs before the first turn, from those after the last one.

    ``known`` holds another vector after the last turn and its result: once both walks agree,
    the rest is the same.
    """
    other, result = known or (None, None)
    for turn in reversed(turns):
        if other == after:
            return result
        after, other = _before(turn, after), other and _before(turn, other)
    return after


def _walk(turns: bytes, after: Costs, state: int) -> Iterator[tuple[str, tuple[int, ...]]]:
    """The edits of each turn, for a conversation that is in ``state`` before the first one."""
    vectors = [after]
    for turn in reversed(turns):
        vectors.append(_before(turn, vectors[-1]))
    for turn, costs in zip(turns, reversed(vectors[:-1])):
        audit, states = _edits(turn, costs, state)
        state = states[-1]
        yield audit, states


def _last_state(turns: bytes, after: Costs, state: int) -> int:
    for _, states in _walk(turns, after, state):
        state = states[-1]
    return state


def _prepared(conversations: DataFrame) -> DataFrame:
    """Turns with their role and fault as one number, and a digest of what they say."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    initial = F.array_position(F.array(*map(F.lit, INITIALS)), F.left(role, F.lit(1)))
    last = F.right(F.rtrim(text, F.lit(SPACES)), F.lit(1))
    fault = F.when(last == "", BLANK).when(last.isin(*".!?"), SOUND).otherwise(CUT_SHORT)
    said = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    return conversations.select(
        "conv_id", "turn", role.alias("role"), text.alias("text"), (initial + 4 * fault).cast("byte").alias("code"), said.alias("said")
    )


def _cut(most_turns: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that turns sorted rows into chunks: lists of consecutive turns of one conversation."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            ends = pc.run_end_encode(batch.column("conv_id")).run_ends.to_numpy()
            size = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(), dtype=np.int64) // CHUNK_BYTES
            full = np.flatnonzero(np.diff(size)) + 1
            cuts = np.unique(np.concatenate([[0], ends, full, np.arange(0, n, most_turns)]))
            # The first and the last conversation of a batch may go on outside it.
            edge = ~np.isin(cuts, ends) | (cuts == n)
            lists = [pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), batch.column(c)) for c in batch.schema.names[1:]]
            ids = pa.array(number + np.arange(len(cuts) - 1))
            number += len(cuts) - 1
            columns = [batch.column("conv_id").take(pa.array(cuts[:-1])), ids, pa.array(~(edge[:-1] | edge[1:])), *lists]
            yield pa.record_batch(columns, ["conv_id", "id", "whole", "turns", "roles", "texts", "codes", "said"])

    return cut


def _marked(codes: list[int], said: list[str], earlier: list[str] | None) -> bytes:
    """The turns' numbers, with those repeated that an earlier turn of the conversation said."""
    seen, marked = set(earlier or ()), []
    for code, key in zip(codes, said):
        marked.append(code % 4 + 4 * REPEATED if key in seen and code // 4 != BLANK else code)
        seen.add(key)
    return bytes(marked)


def _per_row(solve: Callable[[dict], dict], schema: str, df: DataFrame) -> DataFrame:
    """Apply a function to each row of a table of chunks without their texts."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pylist([r | solve(r) for r in batch.to_pylist()], kind)

    kind = pa.schema([(f.split()[0], {"long": pa.int64(), "binary": pa.binary(), "array<int>": pa.list_(pa.int32())}[f.split()[1]]) for f in schema.split(", ")])
    return df.mapInArrow(rows, schema)


def _relay(chunks: DataFrame, neighbour: str, solve: Callable[[dict], dict]) -> DataFrame:
    """Solve chunks again from their neighbour's ``found`` until each was ``given`` just that.

    A chunk without a neighbour keeps what it was given first.
    """
    while True:
        theirs = chunks.select(F.col("id").alias(neighbour), F.col("found").alias("theirs"))
        joined = chunks.join(theirs, neighbour, "left").withColumn("theirs", F.coalesce("theirs", "given"))
        if joined.where("theirs <> given").isEmpty():
            return chunks
        schema = ", ".join(f"{f.name} {f.dataType.simpleString().replace('bigint', 'long')}" for f in chunks.schema)
        chunks = stored(_per_row(solve, schema, joined), "conversation-chunks")


def _solve_split(chunks: DataFrame) -> DataFrame:
    """For chunks of cut conversations: their turns, the costs after them and the state before."""
    # Structs compare nulls as equal, so turns without a conversation id are one conversation.
    key = F.struct("conv_id", "key")
    said = chunks.select("conv_id", "id", F.explode(F.array_distinct("said")).alias("key")).select("id", key.alias("key"))
    first = said.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    earlier = said.join(first, "key").where("id > first").groupBy("id").agg(F.collect_list("key.key").alias("earlier"))
    order = W.partitionBy("conv_id").orderBy("id")
    places = chunks.select("id", F.lag("id").over(order).alias("previous"), F.lead("id").over(order).alias("next"))
    rows = chunks.select("id", "codes", "said").join(places, "id").join(earlier, "id", "left")

    def guess(r: dict) -> dict:
        turns = _marked(r["codes"], r["said"], r["earlier"])
        return {"turns": turns, "given": END, "found": _start_costs(turns, END)}

    def again(r: dict) -> dict:
        given, known = tuple(r["theirs"]), (tuple(r["given"]), tuple(r["found"]))
        return {"given": given, "found": _start_costs(r["turns"], given, known)}

    def states(r: dict) -> dict:
        state = 0 if r["previous"] is None else 3
        return {"costs": r["given"], "given": [state], "found": [_last_state(r["turns"], tuple(r["given"]), state)]}

    def states_again(r: dict) -> dict:
        return {"given": r["theirs"], "found": [_last_state(r["turns"], tuple(r["costs"]), r["theirs"][0])]}

    columns = "id long, previous long, next long, turns binary, given array<int>, found array<int>"
    solved = _relay(stored(_per_row(guess, columns, rows), "conversation-chunks"), "next", again)
    solved = _relay(stored(_per_row(states, columns + ", costs array<int>", solved), "conversation-chunks"), "previous", states_again)
    return solved.select("id", "turns", "costs", F.col("given")[0].alias("state"), F.col("next").isNull().alias("last"))


FACTS = ("blank", "duplicate", "truncated", "illegal", "cost", "first_role", "last_role", "known_turns", "first_turn", "last_turn")


def _read_edits(r: dict) -> dict:
    """The edits of one chunk and what was found in it."""
    turns = r["marked"] if r["marked"] is not None else _marked(r["codes"], r["said"], None)
    faults, roles = [t // 4 for t in turns], [t % 4 for t in turns]
    state, cost, audit, edits = r["state"], 0, "", []
    for i, (letters, states) in enumerate(_walk(turns, tuple(r["costs"]), state)):
        for letter, state in zip(letters, states):
            if letter != "D":
                edits.append({"row": None if letter == "I" else i, "role": None if letter == "K" else ROLES[state]})
        audit += letters
        cost += TRUNCATED if faults[i] == CUT_SHORT and letters[-1] != "D" else 0
    while r["last"] and state not in (0, 3):
        state = WANTED[state]
        edits.append({"row": None, "role": ROLES[state]})
        audit += "I"
    cost += sum(price * audit.count(letter) for letter, price in (("D", DELETE), ("I", INSERT), ("R", REROLE)))
    known = [t for t in r["turns"] if t is not None] or [None]
    facts = [faults.count(BLANK), faults.count(REPEATED), faults.count(CUT_SHORT), sum(map(_is_illegal, roles, roles[1:])), cost]
    facts += [roles[0], roles[-1], len(set(known) - {None}), known[0], known[-1]]
    return dict(zip(FACTS, facts)) | {"audit": audit, "edits": edits}


def _is_illegal(role: int, following: int) -> bool:
    return role == 0 or following not in FOLLOWERS[role]


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read the edits off the costs of each chunk; roles and texts pass through."""
    edits = pa.list_(pa.struct([("row", pa.int32()), ("role", pa.string())]))
    kind = pa.schema([*((f, pa.int64()) for f in FACTS), ("audit", pa.string()), ("edits", edits)])
    kept = ["conv_id", "id", "whole", "roles", "texts"]
    for batch in batches:
        rows = batch.select(["turns", "codes", "said", "marked", "costs", "state", "last"]).to_pylist()
        found = pa.RecordBatch.from_pylist([_read_edits(r) for r in rows], kind)
        yield pa.record_batch([*map(batch.column, kept), *found.columns], [*kept, *kind.names])


def repair(conversations: DataFrame, chunk_turns: int = 10_000) -> DataFrame:
    """Repair every conversation at the least cost.

    Takes turns with ``conv_id``, ``turn``, ``role`` and ``text``, in the order of ``turn`` (nulls
    first; equal ones by role, then with equal texts together). A turn is blank, repeats an
    earlier one of its conversation in role and text, or is truncated (its last character other
    than white space is none of ``.!?``); only the first of these counts. Edits of a turn are K
    (keep, 0), R (change the role to user or assistant, 3) and D (delete, 4), which blank and
    repeated turns need; each truncated turn that stays costs 3 more. I inserts an empty user or
    assistant turn (3). Of the cheapest repairs the one whose letters come first in ASCII is made.

    Returns one row per chunk of a conversation, nearly always the whole one: ``conv_id``, ``id``
    (rising along a conversation), ``whole``, the numbers in ``FACTS``, ``audit`` (the letters of
    the edits) and ``repaired`` (the new turns' ``role`` and ``text``). A null role or text is
    empty, rows without ``conv_id`` are one conversation, and an empty table gives no rows.
    A chunk has at most ``chunk_turns`` turns and about 4 MB of text, or a single longer text.
    """
    order = ["conv_id", "turn", "role", "said"]
    rows = _prepared(conversations).repartitionByRange(*order).sortWithinPartitions(*order)
    kind = {f.name: f.dataType.simpleString() for f in conversations.schema}
    lists = f"turns array<{kind['turn']}>, roles array<string>, texts array<string>, codes array<tinyint>, said array<string>"
    chunks = stored(rows.mapInArrow(_cut(chunk_turns), f"conv_id {kind['conv_id']}, id long, whole boolean, {lists}"), "conversations")
    nothing = {"marked": F.lit(None).cast("binary"), "costs": F.array(*map(F.lit, END)), "state": F.lit(0), "last": F.lit(True)}
    whole = chunks.where("whole").withColumns(nothing)
    solved = _solve_split(chunks.where("not whole")).withColumnRenamed("turns", "marked")
    split = chunks.where("not whole").join(solved, "id").select(whole.columns)
    facts = "".join(f"{f} long, " for f in FACTS)
    found = whole.union(split).mapInArrow(
        _repaired,
        f"conv_id {kind['conv_id']}, id long, whole boolean, roles array<string>, texts array<string>, "
        f"{facts}audit string, edits array<struct<row:int,role:string>>",
    )
    new = lambda e: F.struct(
        F.coalesce(e["role"], F.get("roles", e["row"])).alias("role"), F.coalesce(F.get("texts", e["row"]), F.lit("")).alias("text")
    )
    return found.select("conv_id", "id", "whole", *FACTS, "audit", F.transform("edits", new).alias("repaired"))


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the chunks of each conversation together; they come in order, one after another."""
    now, digest = None, None
    for batch in batches:
        done = []
        for r in batch.to_pylist():
            if now and now["conv_id"] == r["conv_id"]:
                now["illegal"] += _is_illegal(now["last_role"], r["first_role"])
                now["known_turns"] -= now["last_turn"] is not None and now["last_turn"] == r["first_turn"]
                for c in ("blank", "duplicate", "truncated", "illegal", "cost", "known_turns"):
                    now[c] += r[c]
                now["first_turn"] = r["first_turn"] if now["first_turn"] is None else now["first_turn"]
                now |= {"last_turn": r["last_turn"], "last_role": r["last_role"], "audit": now["audit"] + r["audit"]}
            else:
                if now:
                    done.append(_summary(now, digest))
                now, digest = r | {"empty": True}, hashlib.sha256()
            if r["lines"]:
                digest.update(("" if now["empty"] else "\n").encode() + r["lines"].encode())
                now["empty"] = False
        yield pa.RecordBatch.from_pylist(done, _summary_schema(batch))
    if now:
        yield pa.RecordBatch.from_pylist([_summary(now, digest)], _summary_schema(batch))


SUMMARY = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _summary(r: dict, digest) -> dict:
    gaps = r["last_turn"] - r["first_turn"] + 1 - r["known_turns"] if r["known_turns"] else 0
    return {c: r.get(c) for c in ("conv_id", *SUMMARY, "audit")} | {"gaps": gaps, "repaired_sha256": digest.hexdigest()}


def _summary_schema(batch: pa.RecordBatch) -> pa.Schema:
    texts = [("audit", pa.string()), ("repaired_sha256", pa.string())]
    return pa.schema([("conv_id", batch.schema.field("conv_id").type), *((c, pa.int64()) for c in SUMMARY), *texts])


def summarize(repairs: DataFrame) -> DataFrame:
    """One row per conversation of a repair: faults found, cost, audit and a digest of the result.

    ``gaps`` counts turn numbers that are missing between the first and the last,
    ``illegal`` neighbours other than system-user, user-assistant and assistant-user.
    ``repaired_sha256`` is over the repaired turns as ``role:text``, one per line. A digest can
    only be made in order, so the chunks of a long conversation pass through one task, one at
    a time.
    """
    line = lambda x: F.concat(x["role"], F.lit(":"), x["text"])
    rows = repairs.select("conv_id", "id", "whole", *FACTS, "audit", F.array_join(F.transform("repaired", line), "\n").alias("lines"))
    split = rows.where("not whole").repartition("conv_id").sortWithinPartitions("conv_id", "id")
    kind = repairs.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, " + "".join(f"{c} long, " for c in SUMMARY) + "audit string, repaired_sha256 string"
    return rows.where("whole").mapInArrow(_joined, schema).union(split.mapInArrow(_joined, schema))
