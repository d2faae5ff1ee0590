"""Repair of conversations: the cheapest edits that make roles alternate and leave no broken turn.

A sound conversation is empty or holds an optional system turn and then pairs of a user and an
assistant turn. Turns are aligned to such strings of role initials with an edit-distance table,
which covers every target length at once. Only cells that the cheapest repair found so far could
still pass are filled. Each cell keeps its cheapest edits, so those of different lengths can be compared.

Long conversations are aligned block by block: a block's edits depend on the turns before it only
through the last role they leave, so joining the best edits per last role stays exact, and time
grows in proportion to the turns.

A conversation's turns pass through one task in order, since its repair and digest depend on all of
them. They are read twice, first as one letter each, then with their texts, so that a task holds
a letter per turn and never a whole conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
# What any last role can cost more than another one until roles alternate again.
SLACK = 2 * INSERT
BLOCK = 64
ROLES = {"u": "user", "a": "assistant"}
# Codes of turns: their role's initial (x: another one), in capitals if truncated, or this if they must go.
MUST_GO = "-"
_NO_VISIBLE = r"^[\x20\x09-\x0D]*\z"
_CUT_OFF = r"[^.!?\x20\x09-\x0D][\x20\x09-\x0D]*\z"
_EDITS = "conv_id bigint, step bigint, edit string, turn bigint, role string, repaired_role string, text string, fault string"
_REPORT = (
    "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
    "cost bigint, audit string, repaired_sha256 string"
)


def mark_turns(turns: DataFrame) -> DataFrame:
    """``(conv_id, position, turn, role, text, fault)``: turns in order with their first fault.

    Null roles and texts count as empty. Order is by turn, nulls first; ties go by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    filled = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    placed = filled.withColumn("position", F.row_number().over(order))
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("position")) > 1
    fault = (
        F.when(F.col("text").rlike(_NO_VISIBLE), "blank").when(copy, "duplicate").when(F.col("text").rlike(_CUT_OFF), "truncated")
    )
    return placed.withColumn("fault", fault)


def _code(role: str, fault: str | None) -> str:
    if fault in ("blank", "duplicate"):
        return MUST_GO
    initial = role[:1] if role[:1] in ("s", "u", "a") else "x"
    return initial.upper() if fault else initial


def _match_cost(code: str, wanted: str) -> int | None:
    """Cost of a turn standing where the role initial ``wanted`` belongs; None if it cannot."""
    if code == MUST_GO or (wanted == "s" and code.lower() != "s"):
        return None
    return (code.lower() != wanted) * REROLE + code.isupper() * TRUNCATED


def _align(codes: str, target: Callable[[int], str], limit: int) -> Iterator[tuple[int, int, str]]:
    """``(length, cost, edits)`` for each length of ``target`` that ``codes`` reach at a cost up to ``limit``."""
    below, above = limit // DELETE, limit // INSERT
    row: dict[int, tuple[int, str]] = {}
    for i in range(len(codes) + 1):
        last, row = row, {}
        for j in range(max(0, i - below), i + above + 1):
            found = [] if i or j else [(0, "")]
            if j in last:
                found.append((last[j][0] + DELETE, last[j][1] + "D"))
            if j and j - 1 in row and target(j - 1) != "s":
                found.append((row[j - 1][0] + INSERT, row[j - 1][1] + "I"))
            if i and j - 1 in last and (cost := _match_cost(codes[i - 1], target(j - 1))) is not None:
                letter = "K" if codes[i - 1].lower() == target(j - 1) else "R"
                found.append((last[j - 1][0] + cost, last[j - 1][1] + letter))
            if found and (best := min(found))[0] <= limit:
                row[j] = best
    for length, (cost, edits) in row.items():
        yield length, cost, edits


@lru_cache(maxsize=1 << 16)
def repair_block(codes: str, before: str, last: bool) -> dict[str, tuple[int, str]]:
    """The cheapest edits of a block by the role initial that they leave last.

    ``before`` is the initial left by earlier turns, empty at the start. A ``last`` block must end a sound
    conversation. Equal costs go to the edits that come first in ASCII order.
    """
    pairs = "au" if before == "u" else "ua"
    targets = [lambda j: pairs[j % 2]]
    if not before:
        targets.append(lambda j: pairs[(j - 1) % 2] if j else "s")
    slack, limit = (0, INSERT) if last else (SLACK, SLACK)
    while True:
        best: dict[str, tuple[int, str]] = {}
        for target in targets:
            for length, cost, edits in _align(codes, target, limit):
                left = target(length - 1) if length else before
                if not last or left in ("", "a"):
                    best[left] = min(best.get(left, (cost, edits)), (cost, edits))
        needed = min(best.values())[0] + slack if best else 2 * limit
        if best and needed <= limit:
            return {left: found for left, found in best.items() if found[0] <= needed}
        limit = needed


def cheapest_edits(codes: str) -> tuple[int, str]:
    """Cost and letters of the best repair: Keep, Rerole, Delete a turn or Insert one."""
    states = {"": (0, "")}
    for at in range(0, max(len(codes), 1), BLOCK):
        joined: dict[str, tuple[int, str]] = {}
        for before, (cost, edits) in states.items():
            for left, (more, added) in repair_block(codes[at : at + BLOCK], before, at + BLOCK >= len(codes)).items():
                found = (cost + more, edits + added)
                joined[left] = min(joined.get(left, found), found)
        states = joined
    return min(states.values())


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns], strict=True)


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, str, Iterator[tuple]]]:
    """``(conv_id, cost, edits, steps)`` per conversation; steps hold the turns in order, inserted ones too."""
    for conv_id, rows in groupby(_rows(batches), key=lambda row: row[0]):
        readings = groupby(rows, key=lambda row: row[1])
        codes = "".join(_code(role, fault) for *_, role, _, fault in next(readings)[1])
        cost, edits = cheapest_edits(codes)
        yield conv_id, cost, edits, _steps(edits, next(readings)[1])


def _steps(edits: str, rows: Iterator[tuple]) -> Iterator[tuple]:
    """``(edit, turn, role, repaired_role, text, fault)`` for each edit."""
    last = ""
    for edit in edits:
        turn, role, text, fault = (None, None, "", None) if edit == "I" else next(rows)[3:]
        if edit == "D":
            yield edit, turn, role, None, text, fault
            continue
        repaired = role if edit == "K" else ROLES["a" if last == "u" else "u"]
        last = repaired[:1]
        yield edit, turn, role, repaired, text, fault


def _read_twice(turns: DataFrame) -> DataFrame:
    """Marked turns of each conversation in order, first without and then with their texts."""
    marked = mark_turns(turns)
    twice = marked.withColumn("reading", F.explode(F.array(F.lit(0), F.lit(1))))
    text = F.when(F.col("reading") == 1, F.col("text")).alias("text")
    return twice.select("conv_id", "reading", "position", "turn", "role", text, "fault").sortWithinPartitions(
        "conv_id", "reading", "position"
    )


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000, largest: int = 1 << 24) -> Iterator[pa.RecordBatch]:
    """``rows`` as Arrow batches of at most ``size`` rows, closed early at about ``largest`` characters."""
    held, weight = [], 0
    for row in rows:
        held.append(row)
        weight += sum(len(value) for value in row if isinstance(value, str))
        if len(held) == size or weight > largest:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in held], schema)
            held, weight = [], 0
    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in held], schema)


def _arrow_schema(columns: str) -> pa.Schema:
    types = {"bigint": pa.int64(), "string": pa.string()}
    return pa.schema([(name, types[kind]) for name, kind in (column.split() for column in columns.split(","))])


def repair_turns(turns: DataFrame) -> DataFrame:
    """One row per edit of the cheapest repair; the repaired conversation is all rows not deleted, by ``step``.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. ``edit`` is K
    (kept), R (given ``repaired_role``), D (deleted, ``repaired_role`` is null) or I (inserted with empty text).
    ``fault`` is the turn's first of blank, duplicate (equal role and text seen earlier) and truncated
    (not ended by ``.``, ``!`` or ``?``). Blank and duplicate turns are always deleted.
    """

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = (
            (conv_id, number, *step) for conv_id, _, _, found in _repairs(batches) for number, step in enumerate(found)
        )
        yield from _in_batches(steps, _arrow_schema(_EDITS))

    return _read_twice(turns).mapInArrow(edited, _EDITS)


def _report(conv_id: int, cost: int, edits: str, steps: Iterator[tuple]) -> tuple:
    """Faults, edits and digest of one conversation, in the order of ``_REPORT``."""
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    illegal, numbered, first, previous, before = 0, 0, None, None, None
    digest, joint = hashlib.sha256(), ""
    for edit, turn, role, repaired, text, fault in steps:
        if repaired is not None:
            digest.update(f"{joint}{repaired}:{text}".encode())
            joint = "\n"
        if edit == "I":
            continue
        if fault:
            faults[fault] += 1
        illegal += before is not None and before + role[:1] not in ("su", "ua", "au")
        before = role[:1]
        if turn is not None:
            first = turn if first is None else first
            numbered += turn != previous
            previous = turn
    gaps = 0 if first is None else previous - first + 1 - numbered
    return conv_id, gaps, *faults.values(), illegal, cost, edits, digest.hexdigest()


def report_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each distinct ``conv_id`` of ``conversations``: its faults and its cheapest repair.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbouring turns whose roles may not follow each
    other; ``audit`` holds the letters of the edits and ``repaired_sha256`` the digest of the repaired
    ``role:text`` lines. A conversation without turns has zeros, an empty audit and the digest of no text.
    """

    def reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _in_batches((_report(*found) for found in _repairs(batches)), _arrow_schema(_REPORT))

    found = _read_twice(turns).mapInArrow(reported, _REPORT).withColumnRenamed("conv_id", "_id")
    every = conversations.select("conv_id").distinct()
    empty = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    columns = [F.coalesce(c, F.lit(empty.get(c, 0))).alias(c) for c in found.columns[1:]]
    return every.join(found, F.col("conv_id").eqNullSafe(F.col("_id")), "left").select("conv_id", *columns)
