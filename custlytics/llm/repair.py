"""Repair of damaged conversations.

A sound conversation is an optional system turn, then pairs of a user and an
assistant turn.  Damaged ones lost turns, hold some twice, or have wrong roles
or broken texts.  The repair takes the cheapest list of edits: keep a turn, give
it the other role, delete it, or insert an empty one.

The cheapest edits are found turn by turn: for each role that may have come
last, the best edits so far survive.  Survivors share most of their edits, so
they are kept as a tree in which each edit points back to the one before and
counts the edits that build on it.  An edit on which no survivor builds is
dropped, and as soon as all survivors share an edit, it is final and given out.
So a conversation streams through in memory for its undecided end only, however
long it is.

Among edits of one cost the first in alphabetical order win.  This compares
complete lists of edits, though only by rank: two survivors end in a turn of
their own, so neither list begins with the other, and whatever follows leaves
their order as it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: An undeleted turn whose text breaks off.
TRUNCATED_COST = 1

#: Initial of the role that came last ("" for none) -> initials that may follow.
NEXT_ROLES = {"": "su", "s": "u", "u": "a", "a": "u"}
LAST_ROLES = ("", "a")
ROLES = {"u": "user", "a": "assistant"}

#: What it costs at most to go on from the first role as from the second: by
#: inserting turns, or by deleting a system turn that only a start can take.
CATCH_UP = {
    "": {"s": 0, "u": 2, "a": 0},
    "s": {"": 4, "u": 2, "a": 4},
    "u": {"": 5, "s": 2, "a": 2},
    "a": {"": 3, "s": 0, "u": 2},
}

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
LEGAL_PAIRS = ("su", "ua", "au")


class Edit:
    """One edit in the tree of survivors."""

    __slots__ = ("before", "followers", "is_last", "letter", "role", "turn")

    def __init__(self, letter: str, role: str, turn: tuple | None, before: Edit | None):
        self.letter, self.role, self.turn, self.before = letter, role, turn, before
        self.followers: list[Edit] = []
        self.is_last = False
        if before:
            before.followers.append(self)


def insertions(role: str) -> Iterator[tuple[str, str]]:
    """Insertions after ``role``, as letters, with the role that then comes last."""
    yield "", role
    for n in (1, 2):
        role = "a" if role == "u" else "u"
        yield INSERT * n, role


@cache
def moves(initial: str, fault: str | None) -> list[tuple[str, int, str, str]]:
    """Edits by which a turn of role ``initial`` may follow each last role:
    that role, cost, letters (insertions before the turn included), new last role."""
    found = []
    for last in NEXT_ROLES:
        for inserted, role in insertions(last):
            cost = COSTS[INSERT] * len(inserted)
            found.append((last, cost + COSTS[DELETE], inserted + DELETE, role))
            if fault in (BLANK, DUPLICATE):
                continue
            cost += TRUNCATED_COST if fault == TRUNCATED else 0
            for following in NEXT_ROLES[role]:
                if following == initial:
                    found.append((last, cost, inserted + KEEP, following))
                elif following in ROLES:
                    found.append((last, cost + COSTS[REROLE], inserted + REROLE, following))
    return found


class Repair:
    """Finds the edits of one conversation while its turns arrive."""

    def __init__(self) -> None:
        self.root = Edit("", "", None, None)
        # Last role -> cost so far and last edit, in alphabetical order of the edits.
        self.survivors = {"": (0, self.root)}

    def _extend(self, edit: Edit, letters: str, role: str, turn: tuple | None) -> Edit:
        """The edits ``letters`` after ``edit``; the last one gives ``role``."""
        for inserted in letters[:-1] if turn else letters:
            last = edit.role
            edit = Edit(inserted, "a" if last == "u" else "u", None, edit)
        return Edit(letters[-1], role, turn, edit) if turn else edit

    def _survive(self, chosen: dict[str, tuple[int, Edit]]) -> Iterator[Edit]:
        """Drop what none of ``chosen`` builds on; yield what all of them share."""
        for _, edit in chosen.values():
            edit.is_last = True
        for _, edit in self.survivors.values():
            if any(edit is last for _, last in chosen.values()):
                continue
            edit.is_last = False
            while not edit.followers and not edit.is_last and edit.before:
                edit.before.followers.remove(edit)
                edit = edit.before
        self.survivors = chosen
        while len(self.root.followers) == 1 and not self.root.is_last:
            self.root = self.root.followers[0]
            self.root.before = None
            yield self.root

    def take(self, turn: tuple, initial: str, fault: str | None) -> Iterator[Edit]:
        """Take the next turn; yield the edits that are now final."""
        ranks = {last: rank for rank, last in enumerate(self.survivors)}
        best: dict[str, tuple[int, int, str, str]] = {}
        for last, cost, letters, role in moves(initial, fault):
            if last in ranks:
                option = (self.survivors[last][0] + cost, ranks[last], letters, last)
                if role not in best or option < best[role]:
                    best[role] = option
        # Survivors that can't win any more would keep the others apart.
        able = {
            role: option
            for role, option in best.items()
            if all(option[0] <= best[other][0] + CATCH_UP[other].get(role, 0) for other in best)
        }
        chosen = {}
        for role, (cost, _, letters, last) in sorted(able.items(), key=lambda item: item[1][1:3]):
            chosen[role] = (cost, self._extend(self.survivors[last][1], letters, role, turn))
        yield from self._survive(chosen)

    def finish(self) -> Iterator[Edit]:
        """End the conversation; yield the edits that were still open."""
        endings = [
            (cost + COSTS[INSERT] * len(inserted), rank, inserted, last)
            for rank, (last, (cost, _)) in enumerate(self.survivors.items())
            for inserted, role in insertions(last)
            if role in LAST_ROLES
        ]
        cost, _, inserted, last = min(endings)
        yield from self._survive({"": (cost, self._extend(self.survivors[last][1], inserted, "", None))})


def turn_faults(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, text and each turn's first fault: blank, duplicate
    (role and text came before), truncated (ends in no ``.``, ``!`` or ``?``) or null.

    One shuffle, by conversation, serves this and what follows.
    """
    filled = lambda name: F.coalesce(F.col(name), F.lit(" ")).alias(name)
    turns = turns.select("conv_id", "turn", filled("role"), filled("text")).repartition("conv_id")
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK)
        .when(F.row_number().over(earlier) > 1, DUPLICATE)
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED)
    )
    return turns.withColumn("fault", fault)


def rows_of(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in batch.columns))


def batch_of(rows: list[tuple], fields: dict[str, pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, fields.values())], list(fields))


def repair_turns(turns: DataFrame) -> DataFrame:
    """Edit damaged conversations into sound ones at the least cost.

    Reads conv_id, turn, role and text.  Returns one row per edit, in order
    within each conversation: conv_id, the turn, its old_role and fault (null
    where an edit inserts one), edit (K, R, D or I), and the new role and text
    (null where an edit deletes).  Roles are told apart by their first letter.

    Turns are taken in the order of turn, null first, then role and text, so
    ties and repeated rows have a fixed order.  Null roles and texts are read as
    one blank.  Turns with a null conv_id make one conversation; an empty table
    gives no rows.  A conversation of any length is streamed, never held whole.
    """
    ordered = turn_faults(turns).sortWithinPartitions(
        F.asc_nulls_first("conv_id"), F.asc_nulls_first("turn"), "role", "text"
    )

    def edited(edits: Iterator[Edit], conv_id: object) -> Iterator[tuple]:
        for edit in edits:
            turn, old_role, fault, text = edit.turn or (None, None, None, "")
            role = None if edit.letter == DELETE else old_role if edit.letter == KEEP else ROLES[edit.role]
            yield conv_id, turn, old_role, fault, edit.letter, role, None if role is None else text

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repair, current = None, None
        for batch in batches:
            ids = {name: batch.schema.field(name).type for name in ("conv_id", "turn")}
            fields = ids | dict.fromkeys(("old_role", "fault", "edit", "role", "text"), pa.string())
            rows = []
            for conv_id, *turn in rows_of(batch):
                if repair is None or conv_id != current:
                    if repair:
                        rows += edited(repair.finish(), current)
                    repair, current = Repair(), conv_id
                rows += edited(repair.take(tuple(turn), turn[1][:1], turn[2]), conv_id)
            yield batch_of(rows, fields)
        if repair:
            yield batch_of(list(edited(repair.finish(), current)), fields)

    conv, turn = (turns.schema[name].dataType.simpleString() for name in ("conv_id", "turn"))
    schema = f"conv_id {conv}, turn {turn}, old_role string, fault string, edit string, role string, text string"
    return ordered.select("conv_id", "turn", "role", "fault", "text").mapInArrow(repaired, schema)


class Summary:
    """Counts and digests of one conversation while its edits arrive."""

    def __init__(self) -> None:
        self.first_turn = self.last_turn = None
        self.turns = self.illegal = self.cost = 0
        self.faults = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0)
        self.initial: str | None = None
        self.audit: list[str] = []
        self.digest, self.is_empty = hashlib.sha256(), True

    def add(self, edited: list) -> None:
        turn, old_role, fault, edit, role, text = edited
        self.audit.append(edit)
        self.cost += COSTS[edit] + (TRUNCATED_COST if fault == TRUNCATED and edit != DELETE else 0)
        if edit != INSERT:
            if turn is not None and turn != self.last_turn:
                self.turns, self.last_turn = self.turns + 1, turn
                self.first_turn = turn if self.first_turn is None else self.first_turn
            if fault:
                self.faults[fault] += 1
            self.illegal += self.initial is not None and self.initial + old_role[:1] not in LEGAL_PAIRS
            self.initial = old_role[:1]
        if edit != DELETE:
            self.digest.update(f"{'' if self.is_empty else chr(10)}{role}:{text}".encode("utf-8", "replace"))
            self.is_empty = False

    def row(self) -> tuple:
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        counts = (gaps, *self.faults.values(), self.illegal, self.cost)
        return *counts, "".join(self.audit), self.digest.hexdigest()


COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def summarise_repairs(edits: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repair_turns`: missing turn numbers
    (gaps), turns by fault, illegal neighbours among the old roles, the cost,
    all edits as one string (audit), and a digest of the repaired turns.

    Reads the edits in the order they come in, without another shuffle.
    """

    def summarised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary, current = None, None
        for batch in batches:
            texts = dict.fromkeys(("audit", "repaired_sha256"), pa.string())
            fields = {"conv_id": batch.schema.field("conv_id").type} | dict.fromkeys(COUNTS, pa.int64()) | texts
            rows = []
            for conv_id, *edit in rows_of(batch):
                if summary is None or conv_id != current:
                    if summary:
                        rows.append((current, *summary.row()))
                    summary, current = Summary(), conv_id
                summary.add(edit)
            yield batch_of(rows, fields)
        if summary:
            yield batch_of([(current, *summary.row())], fields)

    conv = edits.schema["conv_id"].dataType.simpleString()
    counts = ", ".join(f"{name} long" for name in COUNTS)
    return edits.mapInArrow(summarised, f"conv_id {conv}, {counts}, audit string, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The summary of each of ``conversations`` (conv_id), with zeros, no edits
    and the digest of an empty text where ``turns`` has none left."""
    found = summarise_repairs(repair_turns(turns)).withColumnRenamed("conv_id", "repaired_id")
    wanted = conversations.select("conv_id").distinct()
    empty = hashlib.sha256().hexdigest()
    filled = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in COUNTS]
    return wanted.join(found, F.col("conv_id").eqNullSafe(F.col("repaired_id")), "left").select(
        "conv_id",
        *filled,
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.lit(empty)).alias("repaired_sha256"),
    )
