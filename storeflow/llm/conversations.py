"""Repair of conversations: the cheapest edits that let the roles alternate.

Repaired roles are nothing, or pairs of a user and an assistant turn after at
most one system turn. A row may be kept, deleted or given another role, and an
empty turn may be put in between. Blank and repeated rows must go.

The choice is a shortest path. A path's weight is one integer: its cost stands
in the high digits, below it the letters of the next edits, a fixed width for
each row and zeros after the last, so that the least integer is the cheapest
repair and, of equally cheap ones, the one whose letters come first.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLANKS = " \t\n\x0b\x0c\r"
#: The letters of the edits in the order of the alphabet; 0 stands for none.
LETTERS = " DIKR"
DELETE, INSERT, KEEP, REROLE = 1, 2, 3, 4
COSTS = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
TRUNCATED = 3
#: Binary digits of one row's letters: two letters of three.
WIDTH = 6
#: Rows whose letters a weight holds. Later ones never decide: from one state, no two edits of a row have the same letters.
AHEAD = 32
LOW = WIDTH * AHEAD
#: What came last (nothing, system, user or assistant) and the role that may follow, with what then came last.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
STEPS = ["conv_id", "turn", "place", "edit", "role", "text", "fault", "cost", "illegal"]


def _edits(state: int, initial: str, fault: str | None) -> list[tuple[int, int, int]]:
    """Cost, letters and following state of what can be done with a row."""
    out = []
    for before, at in ((0, state), (INSERT, FOLLOWS[state][1])):
        def add(edit: int, then: int) -> None:
            cost = COSTS[edit] + COSTS.get(before, 0) + (TRUNCATED if fault == "truncated" and edit != DELETE else 0)
            out.append((cost, before << 3 | edit if before else edit << 3, then))

        add(DELETE, at)
        if fault not in ("blank", "duplicate"):
            add(REROLE, FOLLOWS[at][1])
            if INITIALS.get(initial) == FOLLOWS[at][1] or initial == "s" and at == START:
                add(KEEP, INITIALS[initial])
    return out


class Weights:
    """The least weight from each state to the end of a conversation, from its last row to its first."""

    #: What to add at the end: an assistant turn after a user's, both after a system turn.
    ENDS = (0, 6 << LOW | (INSERT << 3 | INSERT) << LOW - WIDTH, 3 << LOW | INSERT << LOW - 3, 0)

    def __init__(self) -> None:
        self.edits: dict[tuple[str, str | None], list] = {}
        self.least = self.ENDS

    def step(self, initial: str, fault: str | None) -> int:
        """Take the row before; returns its best letters from each state, six digits each."""
        initial = initial if initial in INITIALS else ""
        options = self.edits.get((initial, fault))
        if options is None:
            options = self.edits[initial, fault] = [
                [((cost << LOW) + (letters << LOW - WIDTH), then) for cost, letters, then in _edits(state, initial, fault)]
                for state in range(4)]
        mask = (1 << LOW) - 1
        rest = [((w >> LOW) << LOW) + ((w & mask) >> WIDTH) for w in self.least]
        self.least = tuple(min(own + rest[then] for own, then in choices) for choices in options)
        return sum((w >> LOW - WIDTH & 63) << WIDTH * state for state, w in enumerate(self.least))


def _weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds ``choices`` to rows that come conversation by conversation, the last row first."""
    weights, current = Weights(), object()
    for batch in batches:
        out = []
        for conversation, role, fault in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "fault"))):
            if conversation != current:
                current, weights.least = conversation, weights.ENDS
            out.append(weights.step(role[:1], fault))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.int32())], [*batch.schema.names, "choices"])


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of rows that come conversation by conversation, the first row first."""
    nobody = object()
    current, state, place, types = nobody, START, 0, []

    def insertion() -> tuple:
        nonlocal state, place
        role, state = FOLLOWS[state]
        place += 1
        return current, None, place, "I", role, "", None, COSTS[INSERT], None

    def closing() -> Iterator[tuple]:
        while state in (SYSTEM, USER):
            yield insertion()

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], STEPS)

    for batch in batches:
        out, kinds = [], batch.schema
        types = [kinds.field("conv_id").type, kinds.field("turn").type, pa.int64(), *[pa.string()] * 4, pa.int32(), pa.bool_()]
        for conversation, turn, role, text, fault, illegal, choices in zip(*(batch[c].to_pylist() for c in (
                "conv_id", "turn", "role", "text", "fault", "illegal", "choices"))):
            if conversation != current:
                if current is not nobody:
                    out += closing()
                current, state, place = conversation, START, 0
            letters = choices >> WIDTH * state & 63
            if letters >> 3 == INSERT:
                out.append(insertion())
            edit = letters & 7 or letters >> 3
            if edit == REROLE:
                role, state = FOLLOWS[state]
            elif edit == KEEP:
                state = INITIALS[role[0]]
            place += 1
            cost = COSTS[edit] + (TRUNCATED if fault == "truncated" and edit != DELETE else 0)
            out.append((conversation, turn, place, LETTERS[edit], role, text, fault, cost, illegal))
        if out:
            yield batch_of(out)
    if current is not nobody and (out := list(closing())):
        yield batch_of(out)


def edit_steps(rows: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation in ``rows`` (conv_id, turn, role, text), edit by edit.

    One row per edit: ``conv_id``, ``turn`` (null if inserted), ``place``
    (counted from 1 within the conversation), ``edit`` (K keep, R other role, D
    delete, I insert), the resulting ``role`` and ``text``, ``fault``, ``cost``,
    and ``illegal`` (the original row's role may not follow that of the row
    before; null if inserted). Without its D rows this is the repaired
    conversation.

    Rows are taken by turn, null first, then by role and text. A null role or
    text counts as one space, a null ``conv_id`` as a conversation of its own.
    Other columns aren't kept. An empty table gives no rows. A conversation is
    read in order by one task, a batch at a time, so its length is not bound by memory.
    """
    space = F.lit(" ")
    rows = rows.select("conv_id", "turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text")) \
        .repartition("conv_id")
    alike = Window.partitionBy("conv_id").orderBy("role", "text", "turn")
    seen = (F.lag("role").over(alike) == F.col("role")) & (F.lag("text").over(alike) == F.col("text"))
    order = ["turn", "role", "text", "seen"]
    before = F.lag("role").over(Window.partitionBy("conv_id").orderBy(*order))
    legal = F.concat(F.left(before, F.lit(1)), F.left("role", F.lit(1))).isin("su", "ua", "au")
    last = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    marked = rows.withColumn("seen", F.coalesce(seen, F.lit(False))).withColumn("illegal", F.coalesce(~legal, F.lit(False))) \
        .withColumn("fault", F.when(last == "", "blank").when(F.col("seen"), "duplicate")
                    .when(~last.isin(".", "!", "?"), "truncated"))
    # One exchange brings conversations together; the passes only sort within its partitions.
    weighed = marked.sortWithinPartitions("conv_id", *map(F.desc, order)) \
        .mapInArrow(_weighed, T.StructType([*marked.schema, T.StructField("choices", T.IntegerType())]))
    kinds = [marked.schema[c].dataType for c in ("conv_id", "turn")] \
        + [T.LongType(), *[T.StringType()] * 4, T.IntegerType(), T.BooleanType()]
    return weighed.sortWithinPartitions("conv_id", *order) \
        .mapInArrow(_edited, T.StructType([T.StructField(*x) for x in zip(STEPS, kinds)]))


def repair_reports(steps: DataFrame) -> DataFrame:
    """What ``edit_steps`` found and did, one row per conversation.

    ``gaps`` counts the turn numbers missing between the lowest and the highest;
    ``blank``, ``duplicate``, ``truncated`` and ``illegal`` count rows; ``cost``
    sums the edits and ``audit`` holds their letters in order; ``sha256`` is the
    digest of the repaired ``role:text``, joined by line feeds. ``steps`` must
    hold each conversation together and in order, as ``edit_steps`` returns it.
    """
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return steps.mapInArrow(_reported, T.StructType(
        [steps.schema["conv_id"], *[T.StructField(c, T.LongType()) for c in counts],
         T.StructField("audit", T.StringType()), T.StructField("sha256", T.StringType())]))


def _reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    nobody = object()
    current, audit, counts, turns, digest, kind = nobody, [], {}, None, None, None

    def report() -> tuple:
        gaps = turns[1] - turns[0] + 1 - turns[2] if turns else 0
        return (current, gaps, *(counts[c] for c in ("blank", "duplicate", "truncated", "illegal", "cost")), "".join(audit),
                digest.hexdigest())

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            zip(*rows), [kind, *[pa.int64()] * 6, pa.string(), pa.string()])],
            ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "sha256"])

    for batch in batches:
        out, kind = [], batch.schema.field("conv_id").type
        for conversation, turn, _, edit, role, text, fault, cost, illegal in zip(*(c.to_pylist() for c in batch.columns)):
            if conversation != current:
                if current is not nobody:
                    out.append(report())
                current, audit, counts, turns, digest = conversation, [], Counter(), None, hashlib.sha256()
                separator = b""
            audit.append(edit)
            counts["cost"] += cost
            counts["illegal"] += bool(illegal)
            counts[fault] += 1
            if turn is not None:  # lowest, highest and how many different ones, in rising order
                turns = (turn, turn, 1) if turns is None else (turns[0], turn, turns[2] + (turn != turns[1]))
            if edit != "D":
                digest.update(separator + f"{role}:{text}".encode())
                separator = b"\n"
        if out:
            yield batch_of(out)
    if current is not nobody:
        yield batch_of([report()])
