"""Repair of conversations whose turns are missing, repeated, empty or cut off, or carry the wrong role.

A repaired conversation has roles in the order that chat training expects: at
most one system turn, then pairs of user and assistant. Each turn is kept (K),
given another role (R) or deleted (D), and empty turns can be inserted (I)
anywhere. The cheapest way is found by dynamic programming over the turns.

One integer weighs a way: its high digits are the cost, its low digits the
letters of the edits so far, one octal digit each from the left. So the lesser
integer is the cheaper way, or of equally cheap ones the first in the alphabet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_LETTERS = "DIKR"  # octal digits 1 to 4; a way that has ended goes on with zeros
_BLOCK = 64  # turns after which ways are renumbered, so that the integers stay short
_DIGITS = 3 * _BLOCK + 3  # a turn takes two insertions before it and its own edit at most
_COST = 3 * _DIGITS
_NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}  # role to insert or give after the last one
_DELETED = ("blank", "duplicate")

_ORDER = ["turn", "role", "text_hash", "nth"]
_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _ways(initial: str, fault: str | None) -> list[tuple[str, str, int, int, int]]:
    """Ways past one turn: role before, role after, cost, and the edits as octal digits and their number."""
    found = []
    for before in _NEXT:
        last = before
        for inserted in range(3):
            edits = [("D", last, 3)]
            if fault not in _DELETED:
                extra = int(fault == "truncated")
                edits.append(("R", _NEXT[last], 2 + extra))
                if initial == _NEXT[last] or (initial == "s" and last == ""):
                    edits.append(("K", initial, extra))
            for letter, after, cost in edits:
                letters = "I" * inserted + letter
                digits = int("".join(str(1 + _LETTERS.index(x)) for x in letters), 8)
                found.append((before, after, 2 * inserted + cost, digits, len(letters)))
            last = _NEXT[last]
    return found


_WAYS = {(i, f): _ways(i, f) for i in ("s", "u", "a", "") for f in (None, "blank", "duplicate", "truncated")}


class Repair:
    """The cheapest edits of one conversation, found turn by turn in memory of a few letters a turn."""

    def __init__(self):
        self.best = {"": (0, 0)}  # last role so far: weight and number of digits of the best way there
        self.blocks: list[dict[str, tuple[str, str]]] = []  # last role: that of the block before, and the edits since
        self.turns = 0
        self.order = [""]

    def add(self, initial: str, fault: str | None) -> None:
        """Take the next turn: the first letter of its role, and its fault if it has one."""
        if self.turns == _BLOCK:
            self._renumber()
        self.turns += 1
        best: dict[str, tuple[int, int]] = {}
        for before, after, cost, digits, n in _WAYS[initial if initial in _NEXT else "", fault]:
            if before in self.best:
                weight, used = self.best[before]
                weight += (cost << _COST) + (digits << 3 * (_DIGITS - used - n))
                if after not in best or weight < best[after][0]:
                    best[after] = weight, used + n
        self.best = best

    def _renumber(self) -> None:
        """Replace the letters of each way by its place in their order.

        All ways have edited the same turns and end in such an edit, so none
        begins with another, and what follows can't change their order.
        """
        letters = {role: weight & ((1 << _COST) - 1) for role, (weight, _) in self.best.items()}
        self.blocks.append({role: self._edits(role) for role in self.best})
        self.order = sorted(letters, key=letters.get)
        first = 3 * (_DIGITS - 1)
        self.best = {r: ((self.best[r][0] >> _COST << _COST) + (k << first), 1) for k, r in enumerate(self.order)}
        self.turns = 0

    def _edits(self, role: str) -> tuple[str, str]:
        """The role that a way had at the last renumbering, and its edits since."""
        weight, used = self.best[role]
        digits = f"{weight & ((1 << _COST) - 1):0{_DIGITS}o}"[:used]
        if self.blocks:
            return self.order[int(digits[0])], "".join(_LETTERS[int(d) - 1] for d in digits[1:])
        return "", "".join(_LETTERS[int(d) - 1] for d in digits)

    def result(self) -> tuple[int, str]:
        """Cost and letters of the best way to a finished conversation."""
        ends = {}
        for role, missing in (("", 0), ("s", 2), ("u", 1), ("a", 0)):
            if role in self.best:
                weight, used = self.best[role]
                inserted = int("2" * missing or "0", 8) << 3 * (_DIGITS - used - missing)
                ends[role] = weight + (2 * missing << _COST) + inserted, "I" * missing
        role = min(ends, key=ends.get)
        weight, tail = ends[role]
        parts = [tail]
        before, edits = self._edits(role)
        parts.append(edits)
        for block in reversed(self.blocks):
            before, edits = block[before]
            parts.append(edits)
        return weight >> _COST, "".join(reversed(parts))


def faulty_turns(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) with the first fault of each, and columns that settle their order.

    Null roles and texts count as one blank. A turn is ``blank`` without any
    character but ASCII white space, a ``duplicate`` if its conversation has the
    same role and text before, and ``truncated`` if its last such character is
    not one of ``.!?``. Turns of equal number are put in order of role and text hash.
    """
    clean = turns.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"),
    ).withColumn("text_hash", F.xxhash64("text"))
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(F.col("nth") > 1, "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    return clean.withColumn("nth", F.row_number().over(earlier)).withColumn("fault", fault)


def repair_reports(faulty: DataFrame) -> DataFrame:
    """One row per conversation of :func:`faulty_turns`: its faults, and the cheapest edits that repair it.

    gaps counts the turn numbers missing between the first and the last, and
    illegal the neighbours whose roles can't follow one another. A conversation
    is decided in one task, turn after turn; of a turn the task sees the number,
    a role letter and the fault, never the text.
    """

    def reports(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, found = None, []
        for batch in batches:
            turns = batch.turn.astype(object).where(batch.turn.notna(), None)
            for conv_id, turn, initial, fault in zip(batch.conv_id, turns, batch.initial, batch.fault):
                if current is None or current.conv_id != conv_id:
                    if current:
                        found.append(current.row())
                    current = _Report(conv_id)
                current.add(turn, initial, fault)
            if found:
                yield pd.DataFrame(found, columns=["conv_id", *_COUNTS, "audit"])
                found = []
        if current:
            yield pd.DataFrame([current.row()], columns=["conv_id", *_COUNTS, "audit"])

    light = faulty.select("conv_id", "turn", "role", "text_hash", "nth", F.substring("role", 1, 1).alias("initial"), "fault")
    ordered = light.repartition("conv_id").sortWithinPartitions("conv_id", *_ORDER)
    columns = f"conv_id long, {' long, '.join(_COUNTS)} long, audit string"
    return ordered.select("conv_id", "turn", "initial", "fault").mapInPandas(reports, columns)


class _Report:
    """What :func:`repair_reports` tells about one conversation."""

    def __init__(self, conv_id: int):
        self.conv_id, self.repair = conv_id, Repair()
        self.first = self.last = None
        self.distinct = self.illegal = 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.initial = None

    def add(self, turn: int | None, initial: str, fault: str | None) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.distinct += 1
        if self.initial is not None and self.initial + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.initial = initial
        if fault:
            self.faults[fault] += 1
        self.repair.add(initial, fault)

    def row(self) -> tuple:
        gaps = 0 if self.first is None else int(self.last - self.first + 1 - self.distinct)
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, *self.repair.result())


def repaired_turns(faulty: DataFrame, reports: DataFrame) -> DataFrame:
    """The turns left after the edits of ``reports``: conv_id, place (from 0), role and text, in order.

    The edits of a conversation travel as a row before its turns, so that a task
    reads any number of them one after the other. Rows of a conversation stay
    together and in order within their partition.
    """

    def repaired(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        edits, at, place, last, conv = "", 0, 0, "", None
        for batch in batches:
            rows: list[tuple] = []
            for conv_id, role, text, audit in zip(batch.conv_id, batch.role, batch.text, batch.audit):
                if audit is not None:
                    conv, edits, at, place, last = conv_id, audit, 0, 0, ""
                    text = None
                while at < len(edits):
                    edit = edits[at]
                    if edit != "I" and text is None:
                        break
                    at += 1
                    if edit != "D":
                        last = role[:1] if edit == "K" else _NEXT[last]
                        given = role if edit == "K" else {"u": "user", "a": "assistant"}[last]
                        rows.append((conv, place, given, "" if edit == "I" else text))
                        place += 1
                    if edit != "I":
                        text = None
            yield pd.DataFrame(rows, columns=["conv_id", "place", "role", "text"])

    edits = reports.selectExpr("conv_id", "0 as kind", "audit")
    rows = faulty.drop("fault").withColumn("kind", F.lit(1))
    ordered = edits.unionByName(rows, allowMissingColumns=True).repartition("conv_id")
    ordered = ordered.sortWithinPartitions("conv_id", "kind", *_ORDER)
    columns = "conv_id long, place long, role string, text string"
    return ordered.select("conv_id", "role", "text", "audit").mapInPandas(repaired, columns)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, as :func:`repaired_turns` has them in order."""

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, digest = None, None
        for batch in batches:
            found = []
            for conv_id, role, text in zip(batch.conv_id, batch.role, batch.text):
                if conv_id != current:
                    if digest:
                        found.append((current, digest.hexdigest()))
                    current, digest = conv_id, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield pd.DataFrame(found, columns=["conv_id", "repaired_sha256"])
        if digest:
            yield pd.DataFrame([(current, digest.hexdigest())], columns=["conv_id", "repaired_sha256"])

    return repaired.select("conv_id", "role", "text").mapInPandas(digests, "conv_id long, repaired_sha256 string")


def repair_summary(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """Faults, edits and digest of each conversation in ``turns``, after its repair.

    ``conv_ids`` (conv_id) lists conversations to report in any case: one
    without turns has no faults and no edits. Rows without a conv_id are left
    out, and other columns ignored.
    """
    faulty = faulty_turns(turns.where("conv_id is not null"))
    reports = repair_reports(faulty)
    digests = conversation_digests(repaired_turns(faulty, reports))
    found = reports.join(digests, "conv_id", "left")
    if conv_ids is not None:
        found = conv_ids.where("conv_id is not null").select("conv_id").distinct().join(found, "conv_id", "left")
    return found.select(
        "conv_id",
        *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in _COUNTS],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"),
    )
