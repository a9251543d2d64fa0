"""The cheapest repair of damaged conversations: an optional system turn, then user and assistant in turn.

A row can be kept, deleted, or given another role, and empty turns can be inserted. What a row allows
depends on its symbol alone: the initial of its role, and its fault. Each symbol has a matrix of costs between
the states of a conversation; (min, +) products of matrices join rows. Equal consecutive symbols
form a run, which binary powers of its matrix, kept for reuse, cross in one step each.

Rows are dealt in order, so a long conversation lies in several partitions. Two small passes over symbols
tell each partition what the rest of its first and last conversation costs and where it
stands; one or two rows a partition reach the driver for that. Then all partitions write their edits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.session import cut_lineage

WHITE = " \t\n\v\f\r"
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
COSTS = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
TRUNCATED_COST = 3

# States of a conversation: nothing yet, or the role of the last turn. A new turn's role follows from the state.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
NEXT = (USER, USER, ASSISTANT, USER)
FOLLOWING = ("su", "ua", "au")
NEVER = float("inf")
# What it costs to end in each state: missing turns are inserted.
END = (0, 2 * COSTS[INSERT], COSTS[INSERT], 0)

Vector = tuple[float, ...]


def kept_state(state: int, initial: str) -> int | None:
    """The state after a row that keeps its role, or nothing if the role can't stand there."""
    to = INITIALS.get(initial)
    return to if to == NEXT[state] or (to == SYSTEM and state == START) else None


def moves(state: int, symbol: str) -> Iterator[tuple[str, float, int]]:
    """Edits of a row with their cost and the state after them. A symbol is a role's initial and a fault's, or ``x`` if the row must go."""
    yield DELETE, COSTS[DELETE], state
    if symbol != "x":
        extra = TRUNCATED_COST if symbol[1:] else 0
        kept = kept_state(state, symbol[:1])
        if kept is not None:
            yield KEEP, COSTS[KEEP] + extra, kept
        yield REROLE, COSTS[REROLE] + extra, NEXT[state]


def applied(matrix: tuple[Vector, ...], after: Vector) -> Vector:
    return tuple(min([a + b for a, b in zip(row, after, strict=True)]) for row in matrix)


def product(a: tuple[Vector, ...], b: tuple[Vector, ...]) -> tuple[Vector, ...]:
    return tuple(tuple(min(x + y for x, y in zip(row, column, strict=True)) for column in zip(*b, strict=True)) for row in a)


@lru_cache(maxsize=None)
def power(symbol: str, exponent: int) -> tuple[Vector, ...]:
    """Costs between states over ``2**exponent`` rows with one symbol, insertions before each included."""
    if exponent:
        half = power(symbol, exponent - 1)
        return product(half, half)
    rows = []
    for state in range(4):
        costs, spent = [NEVER] * 4, 0
        for _ in range(4):
            for _, cost, to in moves(state, symbol):
                costs[to] = min(costs[to], spent + cost)
            state, spent = NEXT[state], spent + COSTS[INSERT]
        rows.append(tuple(costs))
    return tuple(rows)


def runs_of(symbols: list[str]) -> list[tuple[str, int]]:
    return [(symbol, sum(1 for _ in own)) for symbol, own in groupby(symbols)]


def before_run(symbol: str, n: int, after: Vector) -> Vector:
    """What is still to pay before ``n`` rows with one symbol, from what is to pay after them."""
    for exponent in range(n.bit_length()):
        if n >> exponent & 1:
            after = applied(power(symbol, exponent), after)
    return after


def between(runs: list[tuple[str, int]]) -> tuple[Vector, ...]:
    """Costs between states over all runs: one column for each state at the end."""
    columns = []
    for last in range(4):
        costs = tuple(0 if state == last else NEVER for state in range(4))
        for symbol, n in reversed(runs):
            costs = before_run(symbol, n, costs)
        columns.append(costs)
    return tuple(zip(*columns, strict=True))


def edits(runs: list[tuple[str, int]], after: Vector, state: int) -> Iterator[tuple[str, int]]:
    """The cheapest edits, the least in ASCII order among equals, each with the state after it."""
    ends = [after]
    for symbol, n in reversed(runs[1:]):
        ends.append(before_run(symbol, n, ends[-1]))
    for symbol, n in runs:
        ahead = [ends.pop()]
        for _ in range(n):
            ahead.append(applied(power(symbol, 0), ahead[-1]))
        here = ahead.pop()
        while ahead:
            options = [*moves(state, symbol), (INSERT, COSTS[INSERT], NEXT[state])]
            due = here[state]
            edit, _, state = min(x for x in options if x[1] + (here if x[0] == INSERT else ahead[-1])[x[2]] == due)
            yield edit, state
            if edit != INSERT:
                here = ahead.pop()


def closing(state: int) -> Iterator[tuple[str, int]]:
    while END[state]:
        state = NEXT[state]
        yield INSERT, state


def _fault() -> Column:
    solid = F.rtrim(F.coalesce("text", F.lit("")), F.lit(WHITE))
    return F.when(solid == "", BLANK).when(F.col("_first").isNull(), DUPLICATE).when(~F.right(solid, F.lit(1)).isin(".", "!", "?"), TRUNCATED)


def _ordered(rows: DataFrame) -> DataFrame:
    """Rows with their fault and symbol, dealt and sorted by conversation and turn."""
    rows = rows.select("conv_id", "turn", "role", "text", F.sha2("text", 256).alias("_text"), F.monotonically_increasing_id().alias("_row"))
    rows = cut_lineage(rows)
    first = rows.groupBy("conv_id", "role", "_text").agg(F.min(F.struct("turn", "_row")).alias("_first")).select(F.col("_first._row").alias("_row"), F.lit(True).alias("_first"))
    found = rows.join(first, "_row", "left").withColumn("fault", _fault())
    initial = F.coalesce(F.left("role", F.lit(1)), F.lit(""))
    symbol = F.when(F.col("fault").isin(BLANK, DUPLICATE), "x").otherwise(
        F.concat(F.when(initial.isin(*INITIALS), initial).otherwise("?"), F.when(F.col("fault").isNull(), "").otherwise("t"))
    )
    found = found.withColumns({"symbol": symbol, "initial": initial, "_head": F.left("text", F.lit(100))})
    keys = ["conv_id", "turn", "role", "_head", "_text", "_row"]
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return cut_lineage(found.repartitionByRange(parts, *keys).sortWithinPartitions(*keys).select("conv_id", "turn", "role", "text", "fault", "symbol", "initial"))


def _slices(ids: list) -> list[tuple[int, int]]:
    """Where each conversation of a partition begins and ends."""
    cuts = [i for i in range(len(ids)) if not i or ids[i] != ids[i - 1]]
    return list(zip(cuts, [*cuts[1:], len(ids)], strict=True))


EDGE = "part int, last boolean, only boolean, conv_id {kind}, initial string, costs array<double>"


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A partition's first and last conversation, with the costs of what it holds of them."""
    table = list(batches)
    ids, symbols, initials = ([x for b in table for x in b[c].to_pylist()] for c in ("conv_id", "symbol", "initial"))
    slices = _slices(ids)
    for at in sorted({0, len(slices) - 1}) if slices else ():
        start, end = slices[at]
        costs = [float(x) for row in between(runs_of(symbols[start:end])) for x in row]
        columns = [[TaskContext.get().partitionId()], [at == len(slices) - 1], [len(slices) == 1], [ids[start]], [initials[end - 1]], [costs]]
        types = [pa.int32(), pa.bool_(), pa.bool_(), table[0].schema.field("conv_id").type, pa.string(), pa.list_(pa.float64())]
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types, strict=True)], ["part", "last", "only", "conv_id", "initial", "costs"])


def _last_states(after: dict[int, Vector]):
    """For each state in which a partition's last conversation may enter it, the state in which it leaves."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, table = TaskContext.get().partitionId(), list(batches)
        if part in after and table:
            ids, symbols = ([x for b in table for x in b[c].to_pylist()] for c in ("conv_id", "symbol"))
            start, end = _slices(ids)[-1]
            runs, states = runs_of(symbols[start:end]), []
            for state in range(4):
                for _, state in edits(runs, after[part], state):
                    pass
                states.append(state)
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "states": pa.array([states], pa.list_(pa.int32()))})

    return find


def _links(ordered: DataFrame) -> tuple[dict[int, Vector], dict[int, tuple[int, str]]]:
    """Partitions whose last conversation goes on in the next, with the cost of the rest; and those that
    begin within a conversation, with its state and last role's initial there."""
    symbols = ordered.select("conv_id", "symbol", "initial")
    rows = symbols.mapInArrow(_edges, EDGE.format(kind=ordered.schema["conv_id"].dataType.simpleString())).collect()
    first = {r["part"]: r for r in rows if not r["last"] or r["only"]}
    last = {r["part"]: r for r in rows if r["last"]}
    parts = sorted(last)
    after: dict[int, Vector] = {}
    for part, following in reversed(list(zip(parts, parts[1:], strict=False))):
        edge = first[following]
        if last[part]["conv_id"] == edge["conv_id"]:
            costs = [tuple(edge["costs"][i : i + 4]) for i in range(0, 16, 4)]
            after[part] = applied(tuple(costs), after.get(following, END) if edge["only"] else END)
    if not after:
        return {}, {}
    leaving = {r["part"]: r["states"] for r in symbols.mapInArrow(_last_states(after), "part int, states array<int>").collect()}
    entered: dict[int, tuple[int, str]] = {}
    for part, following in zip(parts, parts[1:], strict=False):
        if part in after:
            state = entered.get(part, (START, ""))[0] if last[part]["only"] else START
            entered[following] = (leaving[part][state], last[part]["initial"])
    return after, entered


def repair_conversations(rows: DataFrame) -> DataFrame:
    """Every edit that repairs the conversations, in order of ``position``.

    ``rows`` has ``conv_id`` (null is a conversation as well), ``turn``, ``role`` and ``text``; further columns are ignored. Turns
    ascend, null first; rows of one turn are taken by role and text. A row's ``fault`` is the first that holds: it is
    ``blank`` (also null), a ``duplicate`` of a role and text seen earlier, or ``truncated``, without ``.``, ``!`` or ``?`` at its
    end. Blank and duplicate rows are deleted.

    Returns ``conv_id``, ``position``, ``edit`` (D, I, K or R: delete, insert, keep, new role), ``cost``, ``turn`` (null for
    inserted rows), ``role`` and ``text`` after the edit (deleted rows: as they were), ``fault``, and ``out_of_order``, whether the
    row's role can't follow that of the row before it. An empty table gives no edits.
    """
    ordered = _ordered(rows)
    after, entered = _links(ordered)
    kinds = {c: ordered.schema[c].dataType for c in ("conv_id", "turn")}
    out = T.StructType.fromDDL(
        f"conv_id {kinds['conv_id'].simpleString()}, position long, edit string, cost long, turn {kinds['turn'].simpleString()}, "
        "role string, text string, fault string, out_of_order boolean"
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None:
            return
        part = TaskContext.get().partitionId()
        position = part << 33
        ids, symbols, initials = (table[c].to_pylist() for c in ("conv_id", "symbol", "initial"))
        slices = _slices(ids)
        types = [table.schema.field(c).type for c in ("conv_id", "turn")]
        schema = pa.schema(list(zip(out.names, [types[0], pa.int64(), pa.string(), pa.int64(), types[1], pa.string(), pa.string(), pa.string(), pa.bool_()], strict=True)))
        found = []
        for at, (start, end) in enumerate(slices):
            state, initial = entered.get(part, (START, "")) if not at else (START, "")
            goes_on = part in after and at == len(slices) - 1
            runs = runs_of(symbols[start:end])
            own = table.slice(start, end - start)
            turns, roles, texts, faults = (own[c].to_pylist() for c in ("turn", "role", "text", "fault"))
            i = 0
            for edit, state in edits(runs, after[part] if goes_on else END, state):
                if edit == INSERT:
                    found.append((ids[start], position, edit, COSTS[edit], None, ROLES[state], "", None, False))
                else:
                    now = initials[start + i]
                    wrong = (at == 0 and part in entered or i > 0) and initial + now not in FOLLOWING
                    cost = COSTS[edit] + (TRUNCATED_COST if faults[i] == TRUNCATED and edit != DELETE else 0)
                    found.append((ids[start], position, edit, cost, turns[i], ROLES[state] if edit == REROLE else roles[i], texts[i], faults[i], wrong))
                    initial, i = now, i + 1
                position += 1
            for edit, state in () if goes_on else closing(state):
                found.append((ids[start], position, edit, COSTS[edit], None, ROLES[state], "", None, False))
                position += 1
            if len(found) > 10_000:
                yield _batch(found, schema)
                found = []
        if found:
            yield _batch(found, schema)

    return ordered.mapInArrow(write, out)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


def summarize_repairs(repairs: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cost of its repair, and digests of the result.

    ``gaps`` counts missing turn numbers between the first and the last; ``audit`` has the letters of all edits;
    ``repaired_sha256`` is the digest of the repaired ``role:text`` lines. Sorted rows stream past, so a conversation of
    any length needs no more memory than its audit.
    """
    counted = ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")
    kind = repairs.schema["conv_id"].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, found, schema = None, [], None

        def close() -> None:
            if own:
                span = 0 if own["low"] is None else own["turn"] - own["low"] + 1 - own["turns"]
                found.append((own["id"], span, *[own[c] for c in counted[1:]], "".join(own["audit"]), own["digest"].hexdigest()))

        for batch in batches:
            schema = schema or pa.schema([("conv_id", batch.schema.field("conv_id").type), *[(c, pa.int64()) for c in counted], ("audit", pa.string()), ("repaired_sha256", pa.string())])
            for conv_id, _, edit, cost, turn, role, text, fault, wrong in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if own is None or own["id"] != conv_id:
                    close()
                    own = {"id": conv_id, "low": None, "turn": None, "turns": 0, "audit": [], "digest": sha256(), "lines": 0, **dict.fromkeys(counted, 0)}
                own["audit"].append(edit)
                own["cost"] += cost
                own["illegal"] += wrong
                if fault:
                    own[fault] += 1
                if turn is not None and turn != own["turn"]:
                    own["low"] = turn if own["low"] is None else own["low"]
                    own["turn"], own["turns"] = turn, own["turns"] + 1
                if edit != DELETE:
                    own["digest"].update(f"{chr(10) if own['lines'] else ''}{role}:{text}".encode())
                    own["lines"] += 1
            if len(found) > 10_000:
                yield _batch(found, schema)
                found.clear()
        close()
        if found:
            yield _batch(found, schema)

    columns = ["conv_id", "position", "edit", "cost", "turn", "role", "text", "fault", "out_of_order"]
    dealt = repairs.select(*columns).repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return dealt.mapInArrow(write, f"conv_id {kind}, " + ", ".join(f"{c} long" for c in counted) + ", audit string, repaired_sha256 string")
