"""Repairs of conversations, against every possible sequence of edits. All chat turns here are made up."""

from __future__ import annotations

import random
import re
from functools import cache
from hashlib import sha256
from itertools import product

import pytest
from pyspark.sql import functions as F

from salesmart.llm.conversation_repair import END, closing, edits, repair_conversations, runs_of, summarize_repairs

SYMBOLS = ["s", "u", "a", "?", "st", "ut", "at", "?t", "x"]
WHOLE = re.compile("(s?(ua)+)?")


def found_edits(symbols: list[str]) -> tuple[float, str]:
    state, letters, cost = 0, "", 0
    for edit, state in edits(runs_of(symbols), END, 0):
        letters += edit
    letters += "".join(edit for edit, _ in closing(state))
    rows = iter(symbols)
    for edit in letters:
        symbol = "" if edit == "I" else next(rows)
        cost += {"D": 4, "I": 3, "K": 0, "R": 3}[edit] + (3 if symbol[1:] and edit != "D" else 0)
    return cost, letters


def every_way(symbols: list[str]) -> tuple[int, str]:
    """The best of all edits with up to two insertions in each gap."""
    gaps = ["", "u", "a", "ua", "au", "uu", "aa"]
    best = None
    rows = [[("D", "", 4)] if x == "x" else [("D", "", 4), *[(e, r, c + 3 * len(x[1:])) for e, r, c in (("K", x[0], 0), ("R", "u", 3), ("R", "a", 3))]] for x in symbols]
    for inserted in product(gaps, repeat=len(symbols) + 1):
        for chosen in product(*rows):
            roles, audit, cost = inserted[0], "I" * len(inserted[0]), 3 * len(inserted[0])
            for (edit, role, price), more in zip(chosen, inserted[1:], strict=True):
                roles, audit, cost = roles + role + more, audit + edit + "I" * len(more), cost + price + 3 * len(more)
            if WHOLE.fullmatch(roles) and (best is None or (cost, audit) < best):
                best = (cost, audit)
    return best


def step_by_step(symbols: tuple[str, ...]) -> tuple[int, str]:
    """The same by plain recursion, for longer conversations."""
    follow = {"": "u", "s": "u", "u": "a", "a": "u"}

    @cache
    def best(i: int, last: str, inserted: int) -> tuple[float, str]:
        ways = [(0, "")] if i == len(symbols) and last in ("", "a") else []
        if inserted < 3:
            ways.append((3, "I", i, follow[last], inserted + 1))
        if i < len(symbols):
            ways.append((4, "D", i + 1, last, 0))
            if symbols[i] != "x":
                extra = 3 * len(symbols[i][1:])
                ways.append((3 + extra, "R", i + 1, follow[last], 0))
                if symbols[i][0] == follow[last] or symbols[i][0] == "s" and last == "":
                    ways.append((extra, "K", i + 1, symbols[i][0], 0))
        totals = [w if len(w) == 2 else (w[0] + (rest := best(*w[2:]))[0], w[1] + rest[1]) for w in ways]
        return min(totals, default=(float("inf"), ""))

    for i in reversed(range(len(symbols))):  # from the end, so that calls don't nest deeply
        for last in follow:
            best(i, last, 0)
    return best(0, "", 0)


def test_cheapest_edits_of_short_conversations():
    for n in (0, 1):
        for symbols in product(SYMBOLS, repeat=n):
            assert found_edits(list(symbols)) == every_way(list(symbols)), symbols
    rng = random.Random(5)
    for symbols in rng.sample(list(product(SYMBOLS, repeat=2)), 30) + [rng.choices(SYMBOLS, k=3)]:
        assert found_edits(list(symbols)) == every_way(list(symbols)), symbols


def test_cheapest_edits_of_longer_conversations():
    rng = random.Random(6)
    for _ in range(400):
        symbols = [x for _ in range(rng.randint(1, 9)) for x in [rng.choice(SYMBOLS)] * rng.choice([1, 1, 2, 7])]
        assert found_edits(symbols) == step_by_step(tuple(symbols)), symbols


def expected(rows: list[tuple]) -> tuple:
    """Faults, costs and digests of one conversation's rows, the plain way."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "", r[2] is not None, r[2] or ""))
    seen, symbols, counts = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        solid = (text or "").rstrip(" \t\n\v\f\r")
        fault = "blank" if not solid else "duplicate" if (role, text) in seen else "truncated" if solid[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        initial = (role or "")[:1]
        symbols.append("x" if fault in ("blank", "duplicate") else (initial if initial in ("s", "u", "a") else "?") + ("t" if fault else ""))
    illegal = sum((a[1] or "")[:1] + (b[1] or "")[:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
    turns = {r[0] for r in rows} - {None}
    cost, audit = step_by_step(tuple(symbols))
    lines, left, last = [], iter(rows), ""
    for edit in audit:
        _, role, text = (None, None, "") if edit == "I" else next(left)
        if edit != "D":
            role = role if edit == "K" else "assistant" if last == "u" else "user"
            last = role[0]
            lines.append(f"{role}:{text}")
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return gaps, *counts.values(), illegal, cost, audit, sha256("\n".join(lines).encode()).hexdigest()


@pytest.mark.parametrize("parts", [1, 8])
def test_tables_with_long_conversations(spark, parts):
    rng = random.Random(7)
    texts = ["Fine.", "So it ends", " \t\n", "", None, "Why?\n ", "Yes!", "No.  "]
    roles = ["user", "assistant", "system", "user", "assistant", None, "", "tool"]
    conversations = {i: rng.randint(1, 9) for i in range(40)} | {None: 120, 7: 700, 8: 300}
    rows = [(c, rng.choice([None, *range(n)]), rng.choice(roles), rng.choice(texts) if rng.random() < 0.4 else f"Text {rng.randrange(300)}.") for c, n in conversations.items() for _ in range(n)]
    rows += rows[:50]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("position", F.lit("x")).repartition(5)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        got = {r[0]: tuple(r)[1:] for r in summarize_repairs(repair_conversations(table)).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert set(got) == set(conversations)
    for c in conversations:
        assert got[c] == expected([r[1:] for r in rows if r[0] == c]), c


def test_empty_table(spark):
    table = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert summarize_repairs(repair_conversations(table)).collect() == []
