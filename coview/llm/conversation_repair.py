"""Repair of conversations whose turns are damaged or out of order.

A good conversation is empty, or runs user, assistant, user, assistant and so
on, after at most one system turn. The cheapest edits that make it so are found
by a Viterbi search over the turns in order, with one survivor for each state
that the repaired part can end in. The survivors' edits form a tree with
reference counts. Once all survivors share an ancestor, the edits up to it are
final and leave the tree, so a long conversation is repaired as it streams by.
Survivors with equal costs are compared by all edits in which they still differ.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coview.llm.common import WHITE_SPACE

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1

# What the repaired part ends in: nothing yet, or a turn of the system, the user or the assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
# The role that must follow in each state, and the state it leads to.
FOLLOWING = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
COMPLETE = (START, ASSISTANT)
# At most this much more than from the second state does the rest of a conversation cost from the first.
DETOUR = {
    (START, SYSTEM): 0, (START, USER): 2, (START, ASSISTANT): 0,
    (SYSTEM, START): 4, (SYSTEM, USER): 2, (SYSTEM, ASSISTANT): 4,
    (USER, START): 5, (USER, SYSTEM): 2, (USER, ASSISTANT): 2,
    (ASSISTANT, START): 3, (ASSISTANT, SYSTEM): 0, (ASSISTANT, USER): 2,
}


@dataclass(slots=True)
class Turn:
    turn: int | None
    role: str
    text: str
    fault: str | None = None


@dataclass(slots=True)
class Edit:
    """One edit, the turn that it leaves (none if deleted) and the edit before it."""

    kind: str
    turn: Turn | None
    before: Edit | None
    depth: int
    references: int = 0


def _first(a: Edit, b: Edit) -> bool:
    """Whether the edits up to ``a`` sort before those up to ``b``, which cost the same."""
    kinds = "", ""
    while a is not b:
        depth = max(a.depth, b.depth)
        if a.depth == depth:
            kinds = a.kind, kinds[1]
            a = a.before
        if b.depth == depth:
            kinds = kinds[0], b.kind
            b = b.before
    # Below a common ancestor, paths of equal cost differ in their first edit.
    return kinds[0] < kinds[1]


class Repair:
    """The search through one conversation; ``add`` and ``finish`` return edits that have become final."""

    def __init__(self) -> None:
        self.root = Edit("", None, None, 0, 1)
        self.survivors: dict[int, tuple[int, Edit]] = {START: (0, self.root)}

    def _offer(self, into: dict, state: int, cost: int, kind: str, turn: Turn | None, before: Edit) -> None:
        held = into.get(state)
        if held and held[0] < cost:
            return
        edit = Edit(kind, turn, before, before.depth + 1, 1)
        before.references += 1
        if held and held[0] == cost and _first(held[1], edit):
            self._release(edit)
            return
        into[state] = cost, edit
        if held:
            self._release(held[1])

    @staticmethod
    def _release(edit: Edit) -> None:
        edit.references -= 1
        while not edit.references:
            edit = edit.before
            edit.references -= 1

    def _insert(self) -> None:
        # Two inserted turns lead from any state to any that inserting can reach.
        for _ in range(2):
            for state in list(self.survivors):
                cost, edit = self.survivors[state]
                role, after = FOLLOWING[state]
                self._offer(self.survivors, after, cost + INSERT_COST, INSERT, Turn(None, role, ""), edit)

    def _settled(self) -> list[Edit]:
        """Edits that all survivors share."""
        if self.root.references > 1:
            return []
        way = [next(iter(self.survivors.values()))[1]]
        while way[-1] is not self.root:
            way.append(way[-1].before)
        way.reverse()
        shared = 0
        # An ancestor of all survivors is referred to once only, unless the survivors part there or one ends there.
        while way[shared].references == 1 and shared + 1 < len(way):
            shared += 1
        final = way[1 : shared + 1]
        self.root = way[shared]
        self.root.before = None
        return final

    def add(self, turn: Turn) -> list[Edit]:
        self._insert()
        after: dict[int, tuple[int, Edit]] = {}
        extra = TRUNCATED_COST if turn.fault == "truncated" else 0
        for state, (cost, edit) in self.survivors.items():
            self._offer(after, state, cost + DELETE_COST, DELETE, None, edit)
            if turn.fault in ("blank", "duplicate"):
                continue
            role, following = FOLLOWING[state]
            if turn.role[:1] == role[0]:
                self._offer(after, following, cost + extra, KEEP, turn, edit)
            elif state == START and turn.role[:1] == "s":
                self._offer(after, SYSTEM, cost + extra, KEEP, turn, edit)
            self._offer(after, following, cost + extra + REROLE_COST, REROLE, Turn(turn.turn, role, turn.text), edit)
        for _, edit in self.survivors.values():
            self._release(edit)
        # Some survivors can no longer win, whatever follows.
        lost = [p for p in after if any(after[p][0] > after[q][0] + DETOUR[q, p] for q in after if q != p)]
        for state in lost:
            self._release(after.pop(state)[1])
        self.survivors = after
        return self._settled()

    def finish(self) -> tuple[int, list[Edit]]:
        """The cost of all edits, and those that were not yet final."""
        self._insert()
        (cost, best), *others = [self.survivors[state] for state in COMPLETE if state in self.survivors]
        for other_cost, other in others:
            if (other_cost, not _first(other, best)) < (cost, True):
                cost, best = other_cost, other
        way = []
        while best is not self.root:
            way.append(best)
            best = best.before
        return cost, way[::-1]


def _fault(text: str, seen: bool) -> str | None:
    end = text.rstrip(WHITE_SPACE)[-1:]
    if not end:
        return "blank"
    return "duplicate" if seen else None if end in ".!?" else "truncated"


def _conversations(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str | None, Turn]]:
    for batch in batches:
        for conv_id, turn, role, text, seen in batch.itertuples(index=False):
            yield conv_id, Turn(None if turn is None else int(turn), role, text, _fault(text, seen))


def _ordered(turns: DataFrame) -> DataFrame:
    """The turns of each conversation in a row, with marks on repeated ones."""
    rows = turns.select(
        # Numbers travel as text: nulls would turn a batch of them into floats.
        F.col("conv_id").cast("string").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    same = Window.partitionBy("conv_id", "role", F.sha2("text", 256)).orderBy("turn")
    marked = rows.withColumn("seen", F.row_number().over(same) > 1)
    laid = marked.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text", "seen")
    return laid.withColumn("turn", F.col("turn").cast("string"))


EDITS = "conv_id string, place long, edit string, turn long, role string, text string"


def repaired_turns(turns: DataFrame) -> DataFrame:
    """All edits of ``turns (conv_id, turn, role, text)``, with the turns that they leave.

    ``edit`` is K (kept), R (role changed), D (deleted) or I (an empty turn
    inserted), ``place`` counts the edits of a conversation from 0, and deleted
    turns have null in the other columns. See :func:`repair_reports` for odd rows.
    """

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, place, current, repair = [], 0, None, None

        def put(edits: list[Edit]) -> None:
            nonlocal place
            for e in edits:
                out.append((current, place, e.kind, *((e.turn.turn, e.turn.role, e.turn.text) if e.turn else (None,) * 3)))
                place += 1

        def frame() -> pd.DataFrame:
            return pd.DataFrame(out, columns=[c.split()[0] for c in EDITS.split(", ")], dtype=object)

        for conv_id, turn in _conversations(batches):
            if repair is None or conv_id != current:
                if repair:
                    put(repair.finish()[1])
                current, place, repair = conv_id, 0, Repair()
            put(repair.add(turn))
            if len(out) >= 5000:
                yield frame()
                out.clear()
        if repair:
            put(repair.finish()[1])
        yield frame()

    return _ordered(turns).mapInPandas(rows, EDITS)


REPORT = (
    "conv_id string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired_sha256 string"
)
LEGAL = {"su", "ua", "au"}


class _Report:
    """Counts of a conversation as its turns pass by, and a digest of the repaired form."""

    def __init__(self, conv_id: str | None) -> None:
        self.conv_id, self.repair, self.kinds, self.digest = conv_id, Repair(), [], hashlib.sha256()
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.first = self.last = self.role = None
        self.different = self.illegal = self.left = 0

    def add(self, turn: Turn) -> None:
        if turn.fault:
            self.faults[turn.fault] += 1
        if self.role is not None:
            self.illegal += self.role + turn.role[:1] not in LEGAL
        self.role = turn.role[:1]
        if turn.turn is not None and turn.turn != self.last:
            self.first = turn.turn if self.first is None else self.first
            self.last, self.different = turn.turn, self.different + 1
        self.put(self.repair.add(turn))

    def put(self, edits: list[Edit]) -> None:
        for edit in edits:
            self.kinds.append(edit.kind)
            if edit.turn:
                self.digest.update(f"{chr(10) if self.left else ''}{edit.turn.role}:{edit.turn.text}".encode())
                self.left += 1

    def row(self) -> tuple:
        cost, edits = self.repair.finish()
        self.put(edits)
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.different
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, cost, "".join(self.kinds), self.digest.hexdigest())


def repair_reports(turns: DataFrame) -> DataFrame:
    """Per conversation of ``turns (conv_id, turn, role, text)``, its faults and its cheapest repair.

    Each turn counts as ``blank``, ``duplicate`` (role and text seen before) or
    ``truncated`` (no closing mark at the end), whichever comes first; ``gaps``
    are missing turn numbers and ``illegal`` counts neighbors whose roles may not
    follow each other. Blank and duplicate turns are always deleted. ``audit``
    holds the edits' letters, see :func:`repaired_turns`; of equally cheap edits,
    those whose letters sort first are taken. ``repaired_sha256`` is the digest of
    the repaired ``role:text`` lines.

    A null role or text counts as empty, and a turn without a role is never kept as it is. Turns without a number come first; those
    that share one are ordered by role and text. Turns without a conversation
    form one of their own. Other columns are ignored. A conversation is read as a
    stream by one task, which holds only edits that are not final yet.
    """

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out: list[tuple] = []
        frame = lambda: pd.DataFrame(out, columns=[c.split()[0] for c in REPORT.split(", ")], dtype=object)
        report = None
        for conv_id, turn in _conversations(batches):
            if report is None or conv_id != report.conv_id:
                if report:
                    out.append(report.row())
                if len(out) >= 5000:
                    yield frame()
                    out.clear()
                report = _Report(conv_id)
            report.add(turn)
        if report:
            out.append(report.row())
        yield frame()

    found = _ordered(turns).mapInPandas(rows, REPORT)
    return found.withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))
