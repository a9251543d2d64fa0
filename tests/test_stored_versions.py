"""Stored tables when runs stop at any step: readers keep the last whole version, and a rerun gives the right tables."""

from __future__ import annotations

import pytest
from salesmart.plans import refresh
from salesmart.sources import storage, tables
from salesmart.sources.tables import append_rows, current, read_table, replace_values, versions, write_table
from tests.test_layers import fresh_house, orders, raw, same
from tests.test_layers import rows_of as rows


class Stopped(Exception):
    """Stands for a lost driver."""


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Let the given number of commits pass and end the run at the next, after its rows are written."""

    def stop(commits: int):
        left, create = [commits], storage.create_text

        def counted(*args):
            if not left[0]:
                raise Stopped
            left[0] -= 1
            return create(*args)

        monkeypatch.setattr(storage, "create_text", counted)
        return lambda: monkeypatch.setattr(storage, "create_text", create)

    return stop


def numbers(spark, *pairs):
    return spark.createDataFrame(pairs, "year int, x int")


def test_replacing_values(spark):
    house = fresh_house(spark)
    write_table(spark, house, "silver", "t", numbers(spark, (1, 10), (2, 20), (None, 30), (3, 40)), "year")
    replace_values(spark, house, "silver", "t", numbers(spark, (2, 21)), "year", [2, None])
    assert rows(read_table(spark, house, "silver", "t")) == [(1, 10), (2, 21), (3, 40)]
    replace_values(spark, house, "silver", "t", numbers(spark, (None, 31), (4, 50)), "year", [1, None, 4])
    want = [(2, 21), (3, 40), (4, 50), (None, 31)]
    assert rows(read_table(spark, house, "silver", "t")) == want == rows(spark.table("t_silver.t"))
    for year in range(3 * tables.MOST_PARTS):
        if year % tables.MOST_PARTS < 2:
            replace_values(spark, house, "silver", "t", numbers(spark, (year, year)), "year", [year])
    assert len(current(spark, house, "silver", "t").parts) < tables.MOST_PARTS
    empty = write_table(spark, house, "silver", "t", numbers(spark).limit(0), "year")
    assert rows(read_table(spark, house, "silver", "t", version=empty)) == [] == rows(spark.table("t_silver.t"))


def test_many_parts_are_gathered(spark, monkeypatch):
    monkeypatch.setattr(tables, "MOST_PARTS", 3)
    house = fresh_house(spark)
    for year in range(7):
        replace_values(spark, house, "silver", "years", numbers(spark, (year, year)), "year", [year])
        append_rows(spark, house, "silver", "list", numbers(spark, (year, year)))
    for name in ("years", "list"):
        assert len(current(spark, house, "silver", name).parts) <= 3
        assert rows(read_table(spark, house, "silver", name)) == [(y, y) for y in range(7)] == rows(spark.table(f"t_silver.{name}"))


def test_another_writer_is_noticed(spark):
    house = fresh_house(spark)
    first = write_table(spark, house, "gold", "t", numbers(spark, (1, 1)))
    write_table(spark, house, "gold", "t", numbers(spark, (2, 2)))
    with pytest.raises(tables.WriteConflict):
        write_table(spark, house, "gold", "t", numbers(spark, (3, 3)), base=first)
    assert rows(read_table(spark, house, "gold", "t")) == [(2, 2)]


def test_half_written_commit_is_passed_over(spark):
    house = fresh_house(spark)
    write_table(spark, house, "gold", "t", numbers(spark, (1, 1)))
    storage.create_text(spark, f"{house.path('gold', 't')}/_versions/0000000002.json", '{"schema": ')
    assert rows(read_table(spark, house, "gold", "t")) == [(1, 1)]
    write_table(spark, house, "gold", "t", numbers(spark, (3, 3)))
    assert rows(read_table(spark, house, "gold", "t")) == [(3, 3)]


def test_only_recent_versions_keep_their_files(spark):
    house = fresh_house(spark)
    for x in range(5):
        write_table(spark, house, "gold", "t", numbers(spark, (x, x)))
    assert len([n for n in storage.names(spark, house.path("gold", "t")) if n.startswith("data-")]) == 2
    assert len(versions(spark, house, "gold", "t")) == 5


@pytest.mark.parametrize("commits", [0, 2, 4, 6, 8])
def test_full_refresh_stopped_and_run_again(spark, stop_at_commit, commits):
    house, inputs = fresh_house(spark), raw(spark)
    want = rows(refresh.full_refresh(spark, house, inputs))
    before = {t: rows(read_table(spark, house, "silver", t)) for t in refresh.SILVER_TABLES}
    go_on = stop_at_commit(commits)
    with pytest.raises(Stopped):
        refresh.full_refresh(spark, house, inputs)
    assert {t: rows(read_table(spark, house, "silver", t)) for t in refresh.SILVER_TABLES} == before
    assert rows(refresh.read_aggregate(spark, house)) == want
    go_on()
    assert rows(refresh.full_refresh(spark, house, inputs)) == want
    assert same(read_table(spark, house, "bronze", "orders"), inputs["orders"])
