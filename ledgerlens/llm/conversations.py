"""Repairing the structure of conversations by weighted interval parsing.

A well-formed conversation is empty, or has an optional system message and then
pairs of a user's and an assistant's message. The grammar is in Chomsky normal
form: its symbols ``(p, q)`` stand for messages that lead from state ``p`` of a
conversation to state ``q``, and each splits into ``(p, r)`` and ``(r, q)``, or is
one edited message. A cell holds, for a span of messages and each symbol, the
cheapest edits; messages may be inserted around each one. Cells of neighbouring
spans are combined bottom-up, short spans first. Whatever leads from ``p`` to
``q`` passes some state at any point between, so one split of a span is enough,
and a long conversation can be parsed in pieces on many machines.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import BATCH_BYTES, small_batches, stored
from ledgerlens.session import ship_package

#: The states: nothing yet, after the system message, after a user, after a reply.
START, SYSTEM, ASKED, ANSWERED = STATES = range(4)

#: Where a message by a role with this initial leads.
MOVES = {"s": {START: SYSTEM}, "u": {START: ASKED, SYSTEM: ASKED, ANSWERED: ASKED}, "a": {ASKED: ANSWERED}}

ROLES = {ASKED: "user", ANSWERED: "assistant"}

#: What edits cost. Keeping a message costs nothing.
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

WHITE_SPACE = " \t\n\x0b\x0c\r"

#: ``(cost, audit)`` of the cheapest edits for each symbol. Of equally cheap ones the
#: first in ASCII counts; none begins another, since longer ones cost more.
Cell = dict[tuple[int, int], tuple[int, str]]


def combined(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans taken together."""
    best: Cell = {}
    for (p, r), (cost, audit) in left.items():
        for q in STATES:
            if (r, q) in right:
                found = (cost + right[r, q][0], audit + right[r, q][1])
                if (p, q) not in best or found < best[p, q]:
                    best[p, q] = found
    return best


def _insertions() -> Cell:
    """Any number of inserted messages: single ones, combined until nothing changes."""
    single: Cell = {(p, q): (INSERT, "I") for role in "ua" for p, q in MOVES[role].items()}
    cell = single | {(p, p): (0, "") for p in STATES}
    while (longer := combined(cell, cell)) != cell:
        cell = longer
    return cell


INSERTIONS = _insertions()


@functools.cache
def _message(symbol: str) -> Cell:
    """The cell of one message: a role's initial, in upper case if the text is
    truncated, or ``d`` for one that has to go."""
    edits: Cell = {(p, p): (DELETE, "D") for p in STATES}
    if symbol != "d":
        extra = TRUNCATED if symbol.isupper() else 0
        edits |= {move: (REROLE + extra, "R") for role in "ua" for move in MOVES[role].items()}
        edits |= {move: (extra, "K") for move in MOVES.get(symbol.lower(), {}).items()}
    return combined(combined(INSERTIONS, edits), INSERTIONS)


@functools.lru_cache(maxsize=20_000)
def _short_span(symbols: str) -> Cell:
    if len(symbols) == 1:
        return _message(symbols)
    half = len(symbols) // 2
    return combined(_short_span(symbols[:half]), _short_span(symbols[half:]))


def parse(symbols: str) -> Cell:
    """The cell of all messages; spans of up to eight are looked up if seen before."""
    return combined_all([_short_span(symbols[i:i + 8]) for i in range(0, len(symbols), 8)])


def combined_all(cells: list[Cell]) -> Cell:
    """The cell of neighbouring spans, combined two by two."""
    while len(cells) > 1:
        cells = [combined(*cells[i:i + 2]) if i + 1 < len(cells) else cells[i] for i in range(0, len(cells), 2)]
    return cells[0] if cells else INSERTIONS


def _adjacent_faults(initials: str) -> int:
    """How many neighbours do not follow each other in a well-formed conversation."""
    return len(initials) - 1 - sum(map(initials.count, ("su", "ua", "au")))


_COUNTS = ("blank", "duplicate", "truncated", "illegal")
_SPAN = ("first_row long, first_turn long, last_turn long, turns long, initials string, "
         + ", ".join(f"{name} long" for name in _COUNTS) + ", costs array<long>, audits array<string>")


def _spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in order, as one parsed span for each conversation in a batch."""
    for batch in batches:
        found = []
        for conv_id, rows in groupby(batch.to_pylist(), itemgetter("conv_id")):
            rows = list(rows)
            turns = [r["turn"] for r in rows if r["turn"] is not None]
            initials = "".join(r["initial"] * r["copies"] for r in rows)
            symbols, blank, duplicate, truncated = [], 0, 0, 0
            for r in rows:
                copies = r["copies"]
                if r["blank"]:
                    blank += copies
                    symbols.append("d" * copies)
                elif r["seen"]:
                    duplicate += copies
                    symbols.append("d" * copies)
                else:
                    duplicate += copies - 1
                    truncated += r["truncated"]
                    symbols.append((r["initial"].upper() if r["truncated"] else r["initial"]) + "d" * (copies - 1))
            cell = parse("".join(symbols))
            edits = [cell.get((p, q), (None, None)) for p in STATES for q in STATES]
            found.append({
                "conv_id": conv_id, "first_row": rows[0]["row"], "first_turn": turns[0] if turns else None,
                "last_turn": turns[-1] if turns else None, "turns": len(set(turns)), "initials": initials[0] + initials[-1],
                "blank": blank, "duplicate": duplicate, "truncated": truncated, "illegal": _adjacent_faults(initials),
                "costs": [cost for cost, _ in edits], "audits": [audit for _, audit in edits]})
        if found:
            yield pa.RecordBatch.from_pylist(found, _span_schema(batch.schema.field("conv_id").type))


def _span_schema(id_type: pa.DataType) -> pa.Schema:
    numbers = ("first_row", "first_turn", "last_turn", "turns")
    return pa.schema([("conv_id", id_type), *((n, pa.int64()) for n in numbers), ("initials", pa.string()),
                      *((n, pa.int64()) for n in _COUNTS), ("costs", pa.list_(pa.int64())), ("audits", pa.list_(pa.string()))])


def _cell(span: dict) -> Cell:
    symbols = [(p, q) for p in STATES for q in STATES]
    return {s: (cost, audit) for s, cost, audit in zip(symbols, span["costs"], span["audits"]) if cost is not None}


def _reports(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The spans of each conversation, in order, as one report."""
    id_type = None

    def spans():
        nonlocal id_type
        for batch in batches:
            id_type = batch.schema.field("conv_id").type
            yield from batch.to_pylist()

    found = []
    for conv_id, group in groupby(spans(), itemgetter("conv_id")):
        group = list(group)
        report = {"conv_id": conv_id} | {name: sum(s[name] for s in group) for name in _COUNTS}
        report["illegal"] += sum(_adjacent_faults(a["initials"][-1] + b["initials"][0]) for a, b in zip(group, group[1:]))
        timed = [s for s in group if s["turns"]]
        shared = sum(a["last_turn"] == b["first_turn"] for a, b in zip(timed, timed[1:]))
        turns = sum(s["turns"] for s in timed) - shared
        report["gaps"] = timed[-1]["last_turn"] - timed[0]["first_turn"] + 1 - turns if timed else 0
        cell = combined_all([_cell(s) for s in group])
        report["cost"], report["audit"] = min(cell[START, START], cell[START, ANSWERED])
        found.append(report)
        if len(found) == 5_000:
            yield pa.RecordBatch.from_pylist(found, _report_schema(id_type))
            found = []
    if found:
        yield pa.RecordBatch.from_pylist(found, _report_schema(id_type))


REPORT = ("gaps", *_COUNTS, "cost")


def _report_schema(id_type: pa.DataType) -> pa.Schema:
    return pa.schema([("conv_id", id_type), *((name, pa.int64()) for name in REPORT), ("audit", pa.string())])


def _messages(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` without nulls but for turns, and a digest of
    role and text, which orders messages of one turn."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit(" ")) for name in ("role", "text"))
    digest = F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256))
    return turns.where("conv_id is not null").select(
        "conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"), digest.alias("digest"))


def diagnose(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation of ``turns (conv_id, turn, role, text)``
    and the cheapest repair.

    Messages are taken by turn, null first. A null role or text counts as one
    space; rows without ``conv_id`` are left out. Each message's first fault counts:
    ``blank``, ``duplicate`` (the conversation has its role and text before) or
    ``truncated`` (it does not end in ``.``, ``!`` or ``?``). ``gaps`` are turns that
    are missing between the first and the last, and ``illegal`` counts neighbours
    whose roles do not follow each other. ``audit`` has a letter for each edit in
    order: Keep, Rerole, Delete, Insert; ``cost`` is what they cost together.
    """
    ship_package(turns.sparkSession)
    initial, end = F.substring("role", 1, 1), F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    rows = _messages(turns).select(
        "conv_id", "turn", "digest", F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("initial"),
        (end == "").alias("blank"), (~end.isin(".", "!", "?")).alias("truncated"))
    # Equal messages of one turn follow each other, so that their number stands for them.
    rows = stored(rows.groupBy(*rows.columns).agg(F.count("*").alias("copies")), "conversation-messages")
    place = F.struct(F.col("turn").isNotNull().alias("known"), "turn")
    repeated = rows.groupBy("conv_id", "digest").agg(F.count("*").alias("n"), F.min(place).alias("first")).where("n > 1").drop("n")
    rows = rows.join(repeated, ["conv_id", "digest"], "left").withColumn("seen", F.coalesce(place > F.col("first"), F.lit(False)))

    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("digest")]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv_id", "turn", "initial", "blank", "truncated", "seen", "copies", F.monotonically_increasing_id().alias("row"))
    id_type = turns.schema["conv_id"].dataType.simpleString()
    spans = ordered.mapInArrow(_spans, f"conv_id {id_type}, {_SPAN}")
    return spans.repartition("conv_id").sortWithinPartitions("conv_id", "first_row").mapInArrow(
        _reports, ", ".join([f"conv_id {id_type}", *(f"{name} long" for name in REPORT), "audit string"]))


def _repaired(rows: Iterator[dict], audit: str) -> Iterator[tuple[str, str, str]]:
    """``(edit, role, text)`` of every message that the audit leaves or adds."""
    state = START
    for edit in audit:
        row = None if edit == "I" else next(rows)
        if edit == "D":
            continue
        if edit == "K":
            role = row["role"]
            state = MOVES[role[0]][state]
        else:
            state = ANSWERED if state == ASKED else ASKED
            role = ROLES[state]
        yield edit, role, row["text"] if row else ""


def repair(turns: DataFrame, reports: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id, place`` from 0, ``edit, role, text``.

    ``reports`` are those of ``diagnose``. The messages of a conversation lie in one
    partition, in order; they pass through its task a batch at a time.
    """
    ship_package(turns.sparkSession)
    id_type = turns.schema["conv_id"].dataType.simpleString()
    audits = reports.select("conv_id", "audit")
    rows = _messages(turns).unionByName(audits, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("audit").isNull(), F.col("turn").asc_nulls_first(), "digest").drop("turn", "digest")

    def edited(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None

        def messages():
            nonlocal schema
            for batch in small_batches(batches):
                ids = batch.schema.field("conv_id").type
                schema = pa.schema([("conv_id", ids), ("place", pa.int64()), *((n, pa.string()) for n in ("edit", "role", "text"))])
                yield from batch.to_pylist()

        found, size = [], 0
        for conv_id, group in groupby(messages(), itemgetter("conv_id")):
            audit = next(group)["audit"]
            for place, (edit, role, text) in enumerate(_repaired(group, audit)):
                found.append({"conv_id": conv_id, "place": place, "edit": edit, "role": role, "text": text})
                size += 100 + len(text)
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(found, schema)
                    found, size = [], 0
        if found:
            yield pa.RecordBatch.from_pylist(found, schema)

    return rows.mapInArrow(edited, f"conv_id {id_type}, place long, edit string, role string, text string")


def digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of each conversation of ``repair``: its messages as
    ``role:text``, joined by line feeds."""
    id_type = repaired.schema["conv_id"].dataType.simpleString()

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, found = None, []

        def result():
            return pa.record_batch([pa.array([i for i, _ in found], ids), pa.array([d for _, d in found])], ["conv_id", "sha256"])

        def messages():
            nonlocal ids
            for batch in batches:
                ids = batch.schema.field("conv_id").type
                yield from batch.to_pylist()

        for conv_id, group in groupby(messages(), itemgetter("conv_id")):
            running = hashlib.sha256()
            for row in group:
                running.update(f"{chr(10) if row['place'] else ''}{row['role']}:{row['text']}".encode())
            found.append((conv_id, running.hexdigest()))
            if len(found) == 5_000:
                yield result()
                found.clear()
        if found:
            yield result()

    return repaired.mapInArrow(hashed, f"conv_id {id_type}, sha256 string")
