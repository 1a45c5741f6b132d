"""Conversation repair: the cheapest edits that make user and assistant take turns again.

A sound conversation is empty, or an optional system message followed by pairs of user
and assistant messages.  Edits of the messages, in order, are the arcs of a lattice whose
nodes are (message, role written last).  Its shortest path is found by auction: nodes
carry prices, a path grows along the arc that is cheapest at these prices, and where no
arc is as cheap as the node's own price, the price rises and the path steps back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SPACES = " \t\n\x0b\x0c\r"
ROLES = {"u": "user", "a": "assistant"}

# What each edit costs; a message that breaks off costs extra unless it is deleted.
REROLE, DELETE, INSERT, BROKEN_OFF = 1, 2, 5, 5

# The initial of the role written last ("" at the start), and the one that may follow it.
FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}
LAST = tuple(FOLLOWS)
# A conversation may end after these.
COMPLETE = ("", "a")
END = ("", "end")


def _edits(message: tuple[str, str], last: str) -> Iterator[tuple[str, int, str, bool]]:
    """Edits possible at a message (role initial, fault) after role ``last``: the edit's
    initial, its cost, the role written last afterwards, and whether the message is dealt
    with.  ``END`` stands for the place after the last message."""
    initial, fault = message
    follows = FOLLOWS[last]
    yield "I", INSERT, follows, False
    if message == END:
        if last in COMPLETE:
            yield "", 0, last, True
        return
    yield "D", DELETE, last, True
    if fault in ("blank", "duplicate"):
        return
    extra = BROKEN_OFF if fault == "truncated" else 0
    yield "R", REROLE + extra, follows, True
    if initial == follows or (initial == "s" and last == ""):
        yield "K", extra, initial, True


@lru_cache(maxsize=65536)
def _auction(message: tuple[str, str], later: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[str, ...]]:
    """Prices of the nodes at ``message`` and the first edit to take from each, given the
    final prices of the nodes behind it (``later``, none below 0).

    A node's final price is its distance to the end.  A path starts at each node in turn
    and is complete once it has dealt with the message, since prices are final from
    there on.  An edit whose cost is exactly the drop in price lies on a shortest path;
    of several, the one with the smallest initial is taken.
    """
    behind = dict(zip(LAST, later))
    price = dict.fromkeys(LAST, 0)

    def offers(last: str) -> list[tuple[int, str, str, bool]]:
        return [(cost + (behind if done else price)[after], edit, after, done)
                for edit, cost, after, done in _edits(message, last)]

    for origin in LAST:
        path = [origin]
        while True:
            lowest, _, after, done = min(offers(path[-1]))
            if price[path[-1]] < lowest:
                price[path[-1]] = lowest
                if len(path) > 1:
                    path.pop()
            elif done:
                break
            else:
                path.append(after)
    first = tuple(min(edit for cost, edit, *_ in offers(last) if cost == price[last]) for last in LAST)
    return tuple(price.values()), first


def cheapest_edits(messages: list[tuple[str, str]]) -> tuple[int, list[tuple[str, str]]]:
    """The lowest cost of repairing ``messages`` (role initial, fault), and the edits as
    (initial, role initial written or ""), the first in ASCII order where several cost the same.

    Messages are priced from the last to the first, so the work grows with their number
    alone.  Prices that differ by a constant lead to the same edits and are looked up.
    """
    cost, later, choices = 0, (0,) * len(LAST), []
    for message in [END, *reversed(messages)]:
        base = min(later)
        later, first = _auction(message, tuple(p - base for p in later))
        cost += base
        choices.append(first)
    cost += later[0]
    last, edits = "", []
    for message, first in zip([*messages, END], reversed(choices)):
        done = False
        while not done:
            chosen = first[LAST.index(last)]
            last, done = next((after, ends) for edit, _, after, ends in _edits(message, last) if edit == chosen)
            if chosen:
                edits.append((chosen, "" if chosen == "D" else last))
    return cost, edits


def _ordered(messages: DataFrame) -> DataFrame:
    """Every conversation twice, in order and in one partition: first (part 0) what is
    wrong with its messages, then (part 1) their texts."""
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("text", "role"))
    rows = messages.select("conv_id", F.col("turn").cast("bigint").alias("turn"), role.alias("role"), text.alias("text"))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text"))
    seen = F.min("place").over(Window.partitionBy("conv_id", "role", "text"))
    end = F.rtrim(F.col("text"), F.lit(SPACES))
    fault = (F.when(end == "", "blank").when(F.col("seen") < F.col("place"), "duplicate")
             .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise(""))
    judged = rows.withColumn("place", place).withColumn("seen", seen).withColumn("fault", fault)
    parts = F.array(F.struct(F.lit(0).alias("part"), F.lit("").alias("text")),
                    F.struct(F.lit(1).alias("part"), F.col("text").alias("text")))
    return judged.select("conv_id", "turn", "place", "role", "fault", F.inline(parts)).sortWithinPartitions(
        "conv_id", "part", "place")


class _Conversation:
    """One conversation on its way through a task.  It keeps a few bytes a message, never
    the texts."""

    def __init__(self, conv_id):
        self.conv_id = conv_id
        self.messages: list[tuple[str, str]] = []
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated", ""), 0)
        self.turns: list[int] = []
        self.illegal = self.n_turns = self.cost = 0
        self.edits: list[tuple[str, str]] | None = None
        self.at = 0

    def judge(self, turn: int | None, role: str, fault: str) -> None:
        initial = role[:1]
        if self.messages and self.messages[-1][0] + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.messages.append((initial, fault))
        self.faults[fault] += 1
        if turn is not None and (not self.turns or turn != self.turns[-1]):
            self.turns = [*self.turns[:1], turn]
            self.n_turns += 1

    def repair(self, role: str | None, text: str | None) -> Iterator[tuple[int, str, str | None, str | None]]:
        """The edits up to and including that of the next message, or without one (None)
        those behind the last: place, initial, role and text."""
        if self.edits is None:
            self.cost, self.edits = cheapest_edits(self.messages)
        while self.at < len(self.edits):
            edit, initial = self.edits[self.at]
            self.at += 1
            written = {"K": role, "D": None}.get(edit, ROLES.get(initial))
            yield self.at, edit, written, {"I": "", "D": None}.get(edit, text)
            if edit != "I":
                return

    @property
    def gaps(self) -> int:
        return self.turns[-1] - self.turns[0] + 1 - self.n_turns if self.turns else 0


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Conversation, tuple | None]]:
    """(conversation, edit) for every edit, and (conversation, None) at its end."""
    now = None
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "part", "turn", "role", "fault", "text"))):
            conv_id, part, turn, role, fault, text = row
            if now is None or now.conv_id != conv_id:
                if now is not None:
                    yield from ((now, edit) for edit in now.repair(None, None))
                    yield now, None
                now = _Conversation(conv_id)
            if part == 0:
                now.judge(turn, role, fault)
            else:
                yield from ((now, edit) for edit in now.repair(role, text))
    if now is not None:
        yield from ((now, edit) for edit in now.repair(None, None))
        yield now, None


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 4096) -> Iterator[pa.RecordBatch]:
    kept = []
    for row in rows:
        kept.append(row)
        if len(kept) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*kept), schema)], schema=schema)
            kept = []
    if kept:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*kept), schema)], schema=schema)


def repaired_conversations(messages: DataFrame) -> DataFrame:
    """(conv_id, place, edit, role, text): the edits of every conversation of ``messages``
    (conv_id, turn, role, text) in order.  ``edit`` is Keep, Rerole, Delete or Insert by its
    initial; deleted messages have neither role nor text, all others are the repaired conversation.

    Nulls and ties are treated as in ``repair_report``.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()),
                        ("role", pa.string()), ("text", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _in_batches(((now.conv_id, *edit) for now, edit in _walk(batches) if edit), schema, 512)

    return _ordered(messages).mapInArrow(run, "conv_id bigint, place bigint, edit string, role string, text string")


def repair_report(messages: DataFrame) -> DataFrame:
    """One row for each conversation of ``messages`` (conv_id, turn, role, text): missing
    turns (gaps), blank, duplicate and truncated messages (each message counts for its first
    fault), illegal neighbours, the cost of the repair, its edits' initials (audit) and the
    SHA-256 of the repaired "role:text" lines.

    Messages are taken by turn, those without one first, then by role and text.  A null
    role or text reads as one space, so such a text is blank.  Conversations without an id
    are one conversation.  Repeated rows are duplicates.  Texts pass one at a time, however
    many or long they are.  An empty table gives an empty result; other columns are ignored.
    """
    names = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = pa.schema([("conv_id", pa.int64()), *((n, pa.int64()) for n in names), ("audit", pa.string()),
                        ("repaired_sha256", pa.string())])

    def reports(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        digest, between = hashlib.sha256(), b""
        for now, edit in _walk(batches):
            if edit is None:
                faults = (now.faults[f] for f in ("blank", "duplicate", "truncated"))
                audit = "".join(initial for initial, _ in now.edits)
                yield now.conv_id, now.gaps, *faults, now.illegal, now.cost, audit, digest.hexdigest()
                digest, between = hashlib.sha256(), b""
            elif edit[1] != "D":
                digest.update(between + f"{edit[2]}:{edit[3]}".encode())
                between = b"\n"

    return _ordered(messages).mapInArrow(
        lambda batches: _in_batches(reports(batches), schema),
        "conv_id bigint, " + ", ".join(f"{n} bigint" for n in names) + ", audit string, repaired_sha256 string")
