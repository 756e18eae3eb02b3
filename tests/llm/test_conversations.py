import hashlib
import heapq
import random

import pytest

from ledgerlens.llm.conversations import ANSWERED, START, combined_all, diagnose, digests, parse, repair

SCHEMA = "conv_id long, turn long, role string, text string, audit string, copies int"
WHITE = " \t\n\x0b\x0c\r"
NEXT = {("start", "s"): "system", ("start", "u"): "user", ("system", "u"): "user", ("user", "a"): "assistant", ("assistant", "u"): "user"}


def cheapest(messages):
    """``(cost, audit, messages)`` of the best repair of ``(role, text, must go, truncated)``,
    found by trying edits from the first message on, cheapest first."""
    heap, visited = [(0, "", 0, "start", ())], set()
    while True:
        cost, audit, i, state, out = heapq.heappop(heap)
        if (i, state) in visited:
            continue
        visited.add((i, state))
        if i == len(messages) and state in ("start", "assistant"):
            return cost, audit, list(out)
        options = []
        for role in ("user", "assistant"):
            if (state, role[0]) in NEXT:
                options.append((3, "I", i, NEXT[state, role[0]], (role, "")))
        if i < len(messages):
            role, text, must_go, truncated = messages[i]
            options.append((4, "D", i + 1, state, None))
            if not must_go:
                for new, edit, price in [(role, "K", 0), ("user", "R", 3), ("assistant", "R", 3)]:
                    if (state, new[:1]) in NEXT:
                        options.append((price + 3 * truncated, edit, i + 1, NEXT[state, new[:1]], (new, text)))
        for price, edit, j, state_then, added in options:
            heapq.heappush(heap, (cost + price, audit + edit, j, state_then, out + ((added,) if added else ())))


def by_hand(rows):
    """The report and digest of one conversation of ``(turn, role, text)``."""
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    rows.sort(key=lambda m: (m[0] is not None, m[0] or 0, hashlib.sha256(f"{len(m[1].encode())}:{m[1]}{m[2]}".encode()).digest()))
    seen, messages, faults = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        end = text.rstrip(WHITE)[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        messages.append((role, text, fault in ("blank", "duplicate"), fault == "truncated"))
    turns = {t for t, _, _ in rows if t is not None}
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit, out = cheapest(messages)
    text = "\n".join(f"{role}:{text}" for role, text in out)
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *faults.values(), illegal, cost, audit,
            hashlib.sha256(text.encode()).hexdigest())


def made_up(seed, size):
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "", None]
    texts = ["Yes.", "No!", "Why?", "So", "And then. ", "Well,\n", "", " \t", None, "é.", "x. y"]
    return [(rng.choice([None, *range(size)]), rng.choice(roles), rng.choice(texts) if rng.random() < 0.5 else f"{rng.random()}.")
            for _ in range(rng.randint(1, size))]


def results(spark, rows):
    turns = spark.createDataFrame([(*row, "x", 9) for row in rows], SCHEMA).repartition(7)
    reports = diagnose(turns)
    found = reports.join(digests(repair(turns, reports)), "conv_id", "left").collect()
    none = hashlib.sha256(b"").hexdigest()
    return {r.conv_id: (*r[1:-1], r.sha256 or none) for r in found}


def test_same_repairs_as_trying_all_edits(spark):
    conversations = {i: made_up(i, 9) for i in range(150)}
    found = results(spark, [(i, *row) for i, rows in conversations.items() for row in rows] + [(None, 1, "user", "No id.")])
    assert found == {i: by_hand(rows) for i, rows in conversations.items()}


def test_a_conversation_that_many_tasks_share(spark):
    """Most rows are of one conversation, cut into many batches, with repeated rows."""
    rng = random.Random(1)
    rows = [(n // 3, rng.choice(["user", "assistant"]), rng.choice(["Again.", f"Message {n}.", f"part {n}"])) for n in range(300)]
    rows += rows[:40]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        found = results(spark, [(5, *row) for row in rows] + [(6, 0, "user", "Hi.")])
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    cost, audit, *_ = found[5][5], found[5][6]
    assert found == {5: by_hand(rows), 6: by_hand([(0, "user", "Hi.")])}
    assert cost > 0 and len(audit) >= len(rows)


@pytest.mark.parametrize("cuts", [(1, 2, 3), (5,), (2, 9, 10, 30)])
def test_any_split_gives_the_same_parse(cuts):
    symbols = "".join(random.Random(2).choices("suaxUAd", k=40))
    parts = [symbols[a:b] for a, b in zip((0, *cuts), (*cuts, 40))]
    assert combined_all([parse(part) for part in parts]) == parse(symbols)
    assert parse("")[START, START] == (0, "") and parse("")[START, ANSWERED] == (6, "II")


def test_no_rows(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert diagnose(turns).count() == 0 and repair(turns, diagnose(turns)).count() == 0
