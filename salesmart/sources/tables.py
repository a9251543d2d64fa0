"""Stored tables of the bronze, silver and gold layers, which change from one whole version to the next.

A table is a folder ``{root}/{database}/{table}``. Every write puts its rows into a Parquet folder of their own and then adds
a small file to ``_versions`` that lists the folders which make up the table. That file is the commit: a run that stops
before it leaves the table as it was, readers see all of a write or nothing, and a plan that reads one version
can write the next. A write that replaces some years lists the other years where they are.

In the session's catalog each table is a view over its current version, so SQL can name it.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.session import storage_root
from salesmart.sources import storage

LAYERS = ("bronze", "silver", "gold")
OWNER = "salesmart.folder"
# Beyond so many folders a write gathers the whole table into one.
MOST_PARTS = 40
OPEN_FILES, MOST_OPEN = "spark.sql.maxConcurrentOutputFileWriters", "32"

# Folders that this process wrote. It removes them once no recent version lists them; others' folders stay.
_made: set[str] = set()


@dataclass(frozen=True)
class Lakehouse:
    """Storage root and database name of each layer."""

    root: str
    bronze: str = "bronze"
    silver: str = "silver"
    gold: str = "gold"

    @classmethod
    def for_session(cls, spark: SparkSession, **names: str) -> Lakehouse:
        return cls(storage_root(spark), **names)

    @classmethod
    def for_job(cls, spark: SparkSession, job: str) -> Lakehouse:
        """A folder and databases of the job's own, the same on every run, so that a rerun replaces its tables."""
        return cls(f"{storage_root(spark)}/{job}", **{layer: f"{job}_{layer}" for layer in LAYERS})

    def database(self, layer: str) -> str:
        return getattr(self, layer)

    def path(self, layer: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/{self.database(layer)}/{table}"

    def name(self, layer: str, table: str) -> str:
        return f"{self.database(layer)}.{table}"


@dataclass(frozen=True)
class Part:
    """A folder of rows, and which values of the table's partition column still count there: all, or ``only`` some, ``without`` others."""

    folder: str
    only: list | None = None
    without: list = field(default_factory=list)

    def less(self, values: list) -> Part:
        if self.only is None:
            return Part(self.folder, None, [*self.without, *[v for v in values if v not in self.without]])
        return Part(self.folder, [v for v in self.only if v not in values], self.without)


@dataclass(frozen=True)
class Version:
    """One committed state of a table. ``notes`` are the writer's own, stored with the rows in one step."""

    number: int
    schema: T.StructType
    partition: str | None
    parts: list[Part]
    notes: dict

    def text(self) -> str:
        parts = [vars(p) for p in self.parts]
        return json.dumps({"schema": self.schema.jsonValue(), "partition": self.partition, "parts": parts, "notes": self.notes})


class WriteConflict(RuntimeError):
    """Another run has changed the table since this one read it."""


def _numbers(spark: SparkSession, folder: str) -> list[int]:
    return sorted(int(n.split(".")[0]) for n in storage.names(spark, f"{folder}/_versions") if n.endswith(".json") and not n.startswith("."))


def _version(spark: SparkSession, folder: str, number: int) -> Version | None:
    """A version, or nothing if its writer stopped within the file."""
    try:
        x = json.loads(storage.read_text(spark, f"{folder}/_versions/{number:010d}.json"))
    except ValueError:
        return None
    return Version(number, T.StructType.fromJson(x["schema"]), x["partition"], [Part(**p) for p in x["parts"]], x["notes"])


def versions(spark: SparkSession, house: Lakehouse, layer: str, table: str, after: int = 0) -> list[Version]:
    """Committed versions beyond ``after``, newest first."""
    folder = house.path(layer, table)
    found = (_version(spark, folder, n) for n in reversed(_numbers(spark, folder)) if n > after)
    return [v for v in found if v]


def current(spark: SparkSession, house: Lakehouse, layer: str, table: str) -> Version | None:
    folder = house.path(layer, table)
    return next((v for n in reversed(_numbers(spark, folder)) if (v := _version(spark, folder, n))), None)


def table_exists(spark: SparkSession, house: Lakehouse, layer: str, table: str) -> bool:
    return current(spark, house, layer, table) is not None


# ---------------------------------------------------------------- reading


def among(column: str, values: list) -> Column:
    """Membership in ``values``, where null is a value like others."""
    known = [v for v in values if v is not None]
    found = F.coalesce(F.col(column).isin(known), F.lit(False)) if known else F.lit(False)
    return found | F.col(column).isNull() if None in values else found


def _part_filter(version: Version, part: Part) -> Column | None:
    if part.only is not None:
        return among(version.partition, part.only)
    return ~among(version.partition, part.without) if part.without else None


def read_version(spark: SparkSession, folder: str, version: Version) -> DataFrame:
    """All rows of one version; a filter on the partition column reads only the folders it needs."""
    parts = []
    for part in version.parts:
        rows, keep = spark.read.schema(version.schema).parquet(f"{folder}/{part.folder}"), _part_filter(version, part)
        parts.append((rows if keep is None else rows.filter(keep)).select(*version.schema.names))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], version.schema)


def read_table(
    spark: SparkSession, house: Lakehouse, layer: str, table: str, columns: list[str] | None = None, version: Version | None = None
) -> DataFrame:
    """The current version of a stored table, or the one given; a missing table fails naming it."""
    version = version or current(spark, house, layer, table)
    if version is None:
        raise FileNotFoundError(f"table {house.name(layer, table)} not found at {house.path(layer, table)}")
    rows = read_version(spark, house.path(layer, table), version)
    return rows.select(*columns) if columns else rows


# ---------------------------------------------------------------- catalog


def ensure_database(spark: SparkSession, house: Lakehouse, layer: str) -> None:
    """Create the layer's database when missing."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{house.database(layer)}`")


def _owner(spark: SparkSession, name: str) -> str | None:
    found = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    return found.get(OWNER)


def _literal(value) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'" if isinstance(value, str) else str(value)


def _condition(version: Version, part: Part) -> str:
    values = part.only if part.only is not None else part.without
    known = [_literal(v) for v in values if v is not None]
    column = f"`{version.partition}`"
    found = " OR ".join([f"coalesce({column} IN ({', '.join(known)}), false)"] * bool(known) + [f"{column} IS NULL"] * (None in values)) or "false"
    return f"({found})" if part.only is not None else f"NOT ({found})"


def register(spark: SparkSession, house: Lakehouse, layer: str, table: str, version: Version) -> None:
    """Let the catalog name mean this version. A table or view of that name that belongs to something else is left alone, and the call fails."""
    ensure_database(spark, house, layer)
    name, folder = house.name(layer, table), house.path(layer, table)
    if spark.catalog.tableExists(name) and (owner := _owner(spark, name)) != folder:
        raise ValueError(f"{name} is in use for {owner or 'a table of another kind'}; it can't name {folder} as well")
    columns = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in version.schema)
    held = [p for p in version.parts if any(not n.startswith(("_", ".")) for n in storage.names(spark, f"{folder}/{p.folder}"))]
    selects = [
        f"SELECT {columns} FROM parquet.`{folder}/{p.folder}`" + (f" WHERE {_condition(version, p)}" if p.only is not None or p.without else "") for p in held
    ]
    if not selects:
        nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in version.schema)
        selects = [f"SELECT {nothing} WHERE false"]
    spark.sql(f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ('{OWNER}' = '{folder}') AS {' UNION ALL '.join(selects)}")


# ---------------------------------------------------------------- writing


def _written(df: DataFrame, folder: str, partition: str | None) -> Part:
    part, conf = Part(f"data-{uuid.uuid4().hex}"), df.sparkSession.conf
    writer = df.write.partitionBy(partition) if partition else df.write
    # With a file open for each value, tasks need not sort their rows by it first.
    ours = partition and conf.get(OPEN_FILES, "0") == "0"
    if ours:
        conf.set(OPEN_FILES, MOST_OPEN)
    try:
        writer.parquet(f"{folder}/{part.folder}")
    finally:
        if ours:
            conf.unset(OPEN_FILES)
    _made.add(f"{folder}/{part.folder}")
    return part


def _commit(
    spark: SparkSession, house: Lakehouse, layer: str, table: str, number: int, df: DataFrame, partition: str | None, parts: list[Part], notes: dict | None
) -> Version:
    folder = house.path(layer, table)
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in df.schema])
    version = Version(number, schema, partition, parts, notes or {})
    if not storage.create_text(spark, f"{folder}/_versions/{number:010d}.json", version.text()):
        raise WriteConflict(f"{house.name(layer, table)} has changed since this run read it")
    register(spark, house, layer, table, version)
    # Readers may still be at the version before this one.
    recent = {f"{folder}/{p.folder}" for v in versions(spark, house, layer, table, number - 2) for p in v.parts}
    for old in [x for x in _made if x.startswith(f"{folder}/") and x not in recent]:
        storage.remove_folder(spark, old)
        _made.discard(old)
    return version


def _next(spark: SparkSession, house: Lakehouse, layer: str, table: str, base: Version | None) -> int:
    """The number for a version that follows ``base``; one that somebody left half written is passed over."""
    now = current(spark, house, layer, table)
    if base is not None and now != base:
        raise WriteConflict(f"{house.name(layer, table)} has changed since this run read it")
    return max(_numbers(spark, house.path(layer, table)), default=0) + 1


def write_table(
    spark: SparkSession, house: Lakehouse, layer: str, table: str, df: DataFrame, partition: str | None = None,
    notes: dict | None = None, base: Version | None = None,
) -> Version:
    """Replace all rows of a stored table by ``df``, which may read the version it replaces; with ``base``, only if that is still the current one."""
    folder = house.path(layer, table)
    number = _next(spark, house, layer, table, base)
    return _commit(spark, house, layer, table, number, df, partition, [_written(df, folder, partition)], notes)


def replace_values(
    spark: SparkSession, house: Lakehouse, layer: str, table: str, df: DataFrame, partition: str, values: list,
    notes: dict | None = None, base: Version | None = None,
) -> Version:
    """Replace the rows with one of ``values`` in the partition column by ``df``; other rows stay where they are.

    A value that ``df`` doesn't have is gone from the table afterwards; rows of ``df`` with further values are added to those
    that are there. The table is made if it is missing.
    """
    base = base or current(spark, house, layer, table)
    if base is None:
        return write_table(spark, house, layer, table, df, partition, notes)
    folder, df = house.path(layer, table), df.select(*base.schema.names)
    kept = [p for p in (p.less(values) for p in base.parts) if p.only != []]
    if len(kept) >= MOST_PARTS:
        rest = Version(base.number, base.schema, partition, kept, {})
        return write_table(spark, house, layer, table, read_version(spark, folder, rest).unionByName(df), partition, notes, base)
    number, new = _next(spark, house, layer, table, base), _written(df, folder, partition)
    return _commit(spark, house, layer, table, number, df, partition, [*kept, new], notes)


def append_rows(spark: SparkSession, house: Lakehouse, layer: str, table: str, df: DataFrame) -> Version:
    """Add rows to a stored table, which is made if it is missing."""
    base = current(spark, house, layer, table)
    if base is None:
        return write_table(spark, house, layer, table, df)
    folder, df = house.path(layer, table), df.select(*base.schema.names)
    if len(base.parts) >= MOST_PARTS:
        return write_table(spark, house, layer, table, read_version(spark, folder, base).unionByName(df), base.partition, base=base)
    number = _next(spark, house, layer, table, base)
    return _commit(spark, house, layer, table, number, df, base.partition, [*base.parts, _written(df, folder, base.partition)], None)


def forget_replaced(spark: SparkSession, house: Lakehouse, layer: str, table: str) -> Version:
    """Commit the current version once more, so that the one before it no longer holds other files, and those this process wrote go."""
    now = current(spark, house, layer, table)
    number = _next(spark, house, layer, table, now)
    return _commit(spark, house, layer, table, number, read_table(spark, house, layer, table, version=now), now.partition, now.parts, now.notes)
