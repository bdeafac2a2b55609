"""Warehouse tables stored as append-only Parquet folders.

Parquet cannot be updated in place, and overwriting a folder leaves it empty if the job fails. Each
write therefore goes to a new numbered subfolder (a part), committed by Spark's `_SUCCESS` marker:

    stg_practice/000007-full/   full snapshot that replaces all earlier parts
    stg_practice/000008-added/  rows appended since the snapshot

Readers see either the old or the new table, and a job may read the table that it replaces.
Nothing is deleted; `superseded` lists what a retention policy may remove. One writer per table
at a time is assumed.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructField, StructType

from syllabase import scratch
from syllabase.folders import Folder
from syllabase.operators.keyed import union_by_name
from syllabase.operators.merge import get_rows_to_upsert, merge_layers
from syllabase.session import apply_defaults

FULL, ADDED = "full", "added"
_PART_NAME_PATTERN = re.compile(rf"(?P<number>[0-9]+)-(?P<kind>{FULL}|{ADDED}.*)")

# A table that reaches this many parts is compacted into one before the next append.
MAX_PARTS = 50


@dataclass(frozen=True)
class Table:
    """A table definition: name, columns (as DDL) and unique key. Null keys never conflict.

    Setting `updated_by` enables merge-on-read: appended rows supersede all earlier rows with the
    same value in that column. If `updated_from` is also set, they supersede only the rows at or
    after their minimum value of that second column. A load then writes only its changes instead
    of the whole table.
    """

    name: str
    columns: str
    key: tuple[str, ...] = ()
    partitioned_by: tuple[str, ...] = ()
    updated_by: str | None = None
    updated_from: str | None = None

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def bind(self, df: DataFrame) -> DataFrame:
        """Select the table's columns from `df` by name, in schema order, and cast their types."""
        return df.selectExpr(
            *[_build_cast_expr(f"`{field.name}`", field) for field in self.schema]
        )

    def no_rows(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the table's schema that the optimizer can prune away."""
        null_exprs = ", ".join(_build_cast_expr("NULL", field) for field in self.schema)
        return spark.sql(f"SELECT {null_exprs} WHERE false")


def _build_cast_expr(value_expr: str, field: StructField) -> str:
    # A SQL string takes one JVM call per column, versus about twenty with the Column API.
    return f"CAST({value_expr} AS {field.dataType.simpleString()}) AS `{field.name}`"


class TableParts:
    """A point-in-time listing of the numbered subfolders of one table or export."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = Folder(spark, folder)
        matches = filter(None, map(_PART_NAME_PATTERN.fullmatch, self._folder.names()))
        self._parts = sorted(matches, key=lambda part: int(part["number"]))

    def live(self) -> list[str]:
        """Return the paths of the latest committed snapshot and the committed appends after it."""
        paths = []
        for part in filter(self._is_complete, reversed(self._parts)):
            paths.append(self._path(part))
            if part["kind"] == FULL:
                break
        return paths[::-1]

    def superseded(self) -> list[str]:
        """Return the paths of the parts that precede the live ones."""
        paths = [self._path(part) for part in self._parts]
        live_paths = self.live()
        return paths[: paths.index(live_paths[0])] if live_paths else []

    def find(self, kind: str) -> list[str]:
        """Return the paths of the committed parts that match `kind` exactly."""
        matching_parts = (part for part in self._parts if part["kind"] == kind)
        return [self._path(part) for part in matching_parts if self._is_complete(part)]

    def next_path(self, kind: str) -> str:
        number = int(self._parts[-1]["number"]) + 1 if self._parts else 1
        return f"{self._folder.path}/{number:06d}-{kind}"

    def _path(self, part: re.Match) -> str:
        return f"{self._folder.path}/{part.string}"

    def _is_complete(self, part: re.Match) -> bool:
        return self._folder.has(f"{part.string}/_SUCCESS")


def create_part_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that emits the `_SUCCESS` marker even on clusters that disable it."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


@dataclass(frozen=True)
class Warehouse:
    """Reads and writes the tables stored under one root folder."""

    spark: SparkSession
    folder: str

    def __post_init__(self):
        apply_defaults(self.spark)

    @classmethod
    def at(cls, spark: SparkSession, folder: str | None) -> "Warehouse":
        """Open the warehouse in `folder`, or a temporary one that lasts until the application ends."""
        return cls(spark, folder or scratch.create_temp_path(spark, "warehouse"))

    def read(self, table: Table) -> DataFrame:
        """Read the table, returning an empty DataFrame if it has never been written."""
        paths = self._parts(table).live()
        merge_key = table.updated_by
        if len(paths) < 2 or not (merge_key or table.partitioned_by):
            return self._scan(table, paths)
        part_dfs = [self._scan(table, [path]) for path in paths]
        return (
            merge_layers(part_dfs, merge_key, table.updated_from)
            if merge_key
            else union_by_name(part_dfs)
        )

    def read_built(self, table: Table) -> DataFrame:
        """Like `read`, but raise if the table was never loaded or the warehouse path is wrong."""
        if not Folder(self.spark, self.folder).has(table.name):
            raise FileNotFoundError(f"{table.name} has not been built in {self.folder}")
        return self.read(table)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Replace the table's contents with `df` and return the stored table."""
        return self._write(table, df, self._parts(table).next_path(FULL))

    def append(
        self, table: Table, df: DataFrame, once_for: str | None = None
    ) -> DataFrame:
        """Append `df` without modifying existing files and return the appended rows.

        Empty input leaves no new part. `once_for` is an idempotency key: only the first append
        with a given value takes effect, so a batch can be replayed safely.
        """
        kind = f"{ADDED}-{once_for}" if once_for else ADDED
        if once_for and (existing_paths := self._parts(table).find(kind)):
            return self._scan(table, existing_paths)
        if self._is_fragmented(table):
            self.replace(table, self.read(table))
        part_folder = Folder(self.spark, self._parts(table).next_path(kind))
        appended_df = self._write(table, df, part_folder.path)
        if appended_df.isEmpty():
            part_folder.remove()
            return self._scan(table, [])
        return appended_df

    def upsert_newest(
        self, table: Table, batch_df: DataFrame, order_by: Sequence[str]
    ) -> DataFrame:
        """Upsert each key's latest row by `order_by` into an `updated_by` table; return the table."""
        self.append(
            table,
            get_rows_to_upsert(
                self.read(table), batch_df, [table.updated_by], order_by
            ),
        )
        return self.read(table)

    def superseded(self, table: Table) -> list[str]:
        """Return the table's part folders that new readers no longer use."""
        return self._parts(table).superseded()

    def _parts(self, table: Table) -> TableParts:
        return TableParts(self.spark, f"{self.folder}/{table.name}")

    def _is_fragmented(self, table: Table) -> bool:
        """Return whether the table has too many parts, or its updates are larger than its base part."""
        paths = self._parts(table).live()
        if len(paths) >= MAX_PARTS:
            return True
        sizes = (
            [Folder(self.spark, path).size() for path in paths]
            if table.updated_by
            else []
        )
        return sum(sizes[1:]) > sum(sizes[:1])

    def _write(self, table: Table, df: DataFrame, path: str) -> DataFrame:
        create_part_writer(table.bind(df)).partitionBy(*table.partitioned_by).parquet(
            path
        )
        return self._scan(table, [path])

    def _scan(self, table: Table, paths: list[str]) -> DataFrame:
        if not paths:
            return table.no_rows(self.spark)
        df = self.spark.read.schema(table.columns).parquet(*paths)
        return df.select(table.schema.names) if table.partitioned_by else df
