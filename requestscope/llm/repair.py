"""Repair of conversations whose turns are missing, repeated, empty or under the wrong role.

A repaired conversation is empty, or a sequence of user and assistant turns
that alternate, from a user's turn to an assistant's, after at most one system
turn.  Of all edits that lead there, the cheapest are taken; equally cheap ones
are told apart by their initials, read in order.

The search is a Viterbi search over four states.  Each state's survivor is a
leaf of one tree of edits.  Nodes count what hangs on them; once all survivors
descend from one node, the edits up to there are settled and leave memory, so
a conversation streams through a task.  Survivors' whole unsettled edits never
begin alike to the end of one of them, so their order, once found, holds for
whatever follows: it is carried along instead of being read off anew.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
PRICES = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_PRICE = 5
BATCH_ROWS = 1000
BATCH_CHARS = 1 << 22

_SPACE = " \t\n\x0b\x0c\r"
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = {_START: _USER, _SYSTEM: _USER, _ASSISTANT: _USER, _USER: _ASSISTANT}
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}
# What the second state pays at most to end up like the first: for deleting a system turn, for inserting an answer.
_DETOURS = {(_START, _ASSISTANT): 2, (_START, _USER): 7, (_SYSTEM, _ASSISTANT): 0, (_SYSTEM, _USER): 5}
_EDITS = "conv_id bigint, edit string, fault string, turn bigint, said_by string, role string, text string"
_REPORTS = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
            "audit string, repaired_sha256 string")


class _Node:
    """One edit of the tree; ``held`` says that it is the last of a survivor."""
    __slots__ = ("parent", "edit", "after", "row", "kids", "held")

    def __init__(self, parent: _Node | None, edit: str, after: int, row: tuple | None):
        self.parent, self.edit, self.after, self.row, self.kids, self.held = parent, edit, after, row, [], False
        if parent:
            parent.kids.append(self)


class Repair:
    """The search over one conversation; ``take`` and ``finish`` give the edits that are settled by then."""

    def __init__(self):
        self.root = _Node(None, "", _START, None)
        self.root.held = True
        # State: cost, place in the order of unsettled edits, and last edit.
        self.survivors = {_START: (0, 0, self.root)}

    def _with_inserts(self) -> dict[int, tuple]:
        """Best way into each state by inserting turns or none: cost, place, initials, last edit."""
        ways = {state: (cost, place, "", node) for state, (cost, place, node) in self.survivors.items()}
        for state, sources in ((_USER, (_START, _SYSTEM, _ASSISTANT)), (_ASSISTANT, (_USER,))):
            known = [ways[s] for s in (state, *sources) if s in ways]
            if known:
                inserted = [(way[0] + PRICES[INSERT], way[1], way[2] + INSERT, way[3]) for way in (ways.get(s) for s in sources) if way]
                ways[state] = min(([ways[state]] if state in ways else []) + inserted, key=lambda way: way[:3])
        return ways

    def _settle(self, best: dict[int, tuple], row: tuple | None) -> Iterator[_Node]:
        """Make the best ways the survivors, drop all others, and give the edits they share."""
        old = [node for _, _, node in self.survivors.values()]
        ranked = sorted(best, key=lambda state: best[state][1:3])
        self.survivors = {}
        for place, state in enumerate(ranked):
            cost, _, edits, node = best[state]
            for i, edit in enumerate(edits):
                consumes = edit != INSERT
                node = _Node(node, edit, state if i == len(edits) - 1 else _NEXT[node.after], row if consumes else None)
            self.survivors[state] = (cost, place, node)
        for node in old:
            node.held = False
        for _, _, node in self.survivors.values():
            node.held = True
        for node in old:
            while node is not self.root and not node.held and not node.kids:
                node.parent.kids.remove(node)
                node = node.parent
        while len(self.root.kids) == 1 and not self.root.held:
            self.root = self.root.kids[0]
            self.root.parent = None
            yield self.root

    def take(self, initial: str, fault: str | None, row: tuple) -> Iterator[_Node]:
        """Consume the next turn; ``row`` comes back with its edit."""
        best: dict[int, tuple] = {}
        extra = TRUNCATED_PRICE if fault == "truncated" else 0
        for state, (cost, place, edits, node) in self._with_inserts().items():
            moves = [(DELETE, state, PRICES[DELETE])]
            if fault not in ("blank", "duplicate"):
                after = _NEXT[state]
                moves.append((REROLE, after, PRICES[REROLE] + extra))
                if initial == "ua"[after == _ASSISTANT]:
                    moves.append((KEEP, after, extra))
                if initial == "s" and state == _START:
                    moves.append((KEEP, _SYSTEM, extra))
            for edit, after, price in moves:
                way = (cost + price, place, edits + edit, node)
                if after not in best or way[:3] < best[after][:3]:
                    best[after] = way
        # A state that another beats whatever follows would hold on to its edits for nothing.
        beaten = {state for (state, other), detour in _DETOURS.items()
                  if state in best and other in best and best[state][0] > best[other][0] + detour}
        return self._settle({state: way for state, way in best.items() if state not in beaten}, row)

    def finish(self) -> Iterator[_Node]:
        ways = self._with_inserts()
        state = min((s for s in (_START, _ASSISTANT) if s in ways), key=lambda s: ways[s][:3])
        yield from self._settle({state: ways[state]}, None)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += len(row[-1] or "")
        if len(held) == BATCH_ROWS or chars > BATCH_CHARS:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _schema(columns: str) -> pa.Schema:
    types = {"bigint": pa.int64(), "string": pa.string()}
    return pa.schema([(name, types[kind]) for name, kind in (c.split() for c in columns.split(", "))])


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits of whole conversations, whose turns come in order."""
    def edited(conv_id, nodes: Iterator[_Node]):
        for node in nodes:
            fault, turn, role, text = node.row or (None, None, None, "")
            new = role if node.edit == KEEP else None if node.edit == DELETE else _ROLES[node.after]
            yield conv_id, node.edit, fault, turn, role, new, text
            node.row = None

    def edits():
        search, current = None, None
        for batch in batches:
            for conv_id, turn, role, text, fault in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "role", "text", "fault"))):
                if search is None or conv_id != current:
                    if search:
                        yield from edited(current, search.finish())
                    search, current = Repair(), conv_id
                yield from edited(conv_id, search.take((role or "")[:1], fault, (fault, turn, role, text)))
        if search:
            yield from edited(current, search.finish())

    return _batches(edits(), _schema(_EDITS))


def repair_turns(turns: DataFrame) -> DataFrame:
    """Every edit of every conversation, in order: conv_id, edit, fault, turn, said_by, role, text.

    Needs conv_id, turn, role and text.  ``edit`` is K (keep), R (give the turn
    the role in ``role``), D (delete) or I (insert an empty turn).  The repaired
    conversation is ``role`` and ``text`` of all edits but deletions.
    ``fault`` is the first that holds of: ``blank``, without a character other
    than white space, as nulls are; ``duplicate``, with role and text of an
    earlier turn; ``truncated``, without a closing mark.  Blank and duplicate
    turns must go; a truncated one may stay at a price.

    Turns lie in order of their number, nulls first; those that share one, in
    order of role and text.  Only the first letter of a role counts, and a null
    role can't be kept.  Null ids form one conversation.  An empty table gives
    no rows.  The edits of a conversation lie together in one partition.
    """
    text = F.rtrim(F.coalesce("text", F.lit("")), F.lit(_SPACE))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = (F.when(text == "", "blank").when(F.col("seen"), "duplicate")
             .when(~F.right(text, F.lit(1)).isin(".", "!", "?"), "truncated"))
    marked = turns.select("conv_id", "turn", "role", "text").repartition("conv_id").withColumn("seen", seen).select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"), "role", "text", fault.alias("fault"))
    return marked.sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(_repair, _EDITS)


class _Report:
    """Adds up one conversation's edits."""

    def __init__(self, conv_id):
        self.conv_id, self.audit, self.text, self.cost = conv_id, [], hashlib.sha256(), 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.first = self.last = self.before = None
        self.turns = self.illegal = self.kept = 0

    def add(self, edit, fault, turn, said_by, role, text):
        self.audit.append(edit)
        self.cost += PRICES[edit] + (TRUNCATED_PRICE if fault == "truncated" and edit != DELETE else 0)
        if role is not None:
            self.text.update((("\n" if self.kept else "") + f"{role}:{text}").encode("utf-8", "surrogatepass"))
            self.kept += 1
        if edit == INSERT:
            return
        if fault:
            self.faults[fault] += 1
        if turn is not None and turn != self.last:
            self.first, self.last, self.turns = turn if self.first is None else self.first, turn, self.turns + 1
        initial = (said_by or "")[:1]
        if self.before is not None and self.before + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.before = initial

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.text.hexdigest()


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def reports():
        report = None
        for batch in batches:
            for conv_id, *edit in zip(*(column.to_pylist() for column in batch.columns)):
                if report is None or conv_id != report.conv_id:
                    if report:
                        yield report.row()
                    report = _Report(conv_id)
                report.add(*edit)
        if report:
            yield report.row()

    return _batches(reports(), _schema(_REPORTS))


def repair_reports(turns: DataFrame) -> DataFrame:
    """What was wrong with each conversation, what its repair costs, and a digest of the repaired text.

    Takes what ``repair_turns`` takes.  ``gaps`` counts the turn numbers that
    are missing between the smallest and the largest; blank, duplicate and
    truncated the turns by their first fault; ``illegal`` the neighbours whose
    roles may not follow each other.  ``audit`` holds the initials of the edits,
    and repaired_sha256 digests the lines ``role:text`` of the repaired turns.
    """
    return repair_turns(turns).mapInArrow(_add_up, _REPORTS)
