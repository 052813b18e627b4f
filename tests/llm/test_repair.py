"""Repair of conversations against a search through all lists of edits.  All conversations are made up."""

from __future__ import annotations

import hashlib
import random
import re

from meterline.llm import repair

SCHEMA = "conv_id long, turn long, role string, text string, extra int"


def cheapest(turns: list[tuple[str, str, str | None]]) -> tuple[int, str, list[tuple[str, str]]]:
    """Cost, edits and repaired turns by trying everything no dearer than deleting all turns."""
    found = []

    def go(i: int, cost: int, edits: str, out: list) -> None:
        if cost > 2 * len(turns):
            return
        if i == len(turns):
            if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in out)):
                found.append((cost, edits, out))
        else:
            role, text, fault = turns[i]
            go(i + 1, cost + 2, edits + "D", out)
            if fault not in ("blank", "duplicate"):
                price = 5 * (fault == "truncated")
                go(i + 1, cost + price, edits + "K", [*out, (role, text)])
                for other in ("user", "assistant"):
                    go(i + 1, cost + price + 1, edits + "R", [*out, (other, text)])
        for role in ("user", "assistant"):
            go(i, cost + 5, edits + "I", [*out, (role, "")])

    go(0, 0, "", [])
    return min(found)


def plain(rows: list[tuple]) -> tuple:
    rows = sorted(((t is not None, t or 0, r or "", x or "") for _, t, r, x, _ in rows))
    turns, seen = [], set()
    for _, _, role, text in rows:
        words = text.strip(" \t\n\v\f\r")
        fault = "blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else None
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = {t for known, t, _, _ in rows if known}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
    cost, edits, out = cheapest(turns)
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
    return gaps, *(sum(t[2] == f for t in turns) for f in ("blank", "duplicate", "truncated")), illegal, cost, edits, digest


def test_repairs_match_a_full_search(spark):
    pick = random.Random(3)
    rows = []
    for conv in range(300):
        for turn in range(pick.randint(1, 5)):
            role = pick.choice(["user", "assistant", "user", "assistant", "system", "tool", None, ""])
            text = pick.choice(["Fine.", "Good!", "What?  ", "and then", "More.", " \n", None, "", "Well."])
            rows.append((conv, pick.choice([turn, turn, turn * 2, None]), role, text, 1))
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    ids = spark.createDataFrame([(i,) for i in range(301)], "conv_id long")
    found = {r[0]: tuple(r[1:]) for r in repair.repair_digests(table, ids).collect()}
    assert found[300] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    for conv in range(300):
        assert found[conv] == plain([r for r in rows if r[0] == conv]), conv


def test_endings_are_shared_and_long_conversations_are_repaired():
    endings = repair.Endings()
    for signature in sorted(s[::-1] for s in ("ua" * 50_000, "sua" + "ua" * 49_999, "ux" + "ua" * 10, "")):
        before = endings.nodes[:]
        endings.enter(signature)
        shared = sum(1 for a, b in zip(before, endings.nodes, strict=False) if a is b)
        cost, audit, _, _ = endings.repair()
        assert len(endings.nodes) == len(signature) + 1 and shared >= 1
        assert cost == (4 if "x" in signature else 0) and len(audit) == len(signature)


def test_an_empty_table_has_no_repairs(spark):
    empty = spark.createDataFrame([], SCHEMA)
    plans, repaired = repair.repair_conversations(empty)
    assert plans.count() == 0 and repaired.count() == 0
