"""Parquet tables that support concurrent appends and rewrites.

Data is stored in `<table>/version=<name>/<day>=<date>/`. An append writes to its own staging
directory and then moves the files into the initial version, so incomplete output from a killed
run is never published. A rewrite creates a new version and then swaps a small pointer file, which
also lists the files that the version replaces. Readers therefore see each row exactly once, and
concurrently appended files are preserved. Tables never delete data: `find_obsolete_paths` lists
what is safe to remove.

Appends and rewrites are fenced separately: only the latest run of each kind may proceed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Iterable
from dataclasses import asdict, dataclass
from datetime import date, datetime
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clickstar.functions.times import ntz_literal
from clickstar.schemas import TableSpec, to_ddl
from clickstar.sources.fencing import FencingToken, revoked
from clickstar.sources.files import Folder
from clickstar.sources.key_files import KeyFiles

_SCHEMA_FILE = "_schema.json"
_POINTER_FOLDER = "_versions"
_VERSION = "version"
_INITIAL_VERSION = "0-initial"
# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

DayFilter = Callable[[date | None], bool]


class DataFile(NamedTuple):
    """A data file, identified by its path relative to the table directory."""

    name: str
    size: int
    day: date | None


class StagedWrite(NamedTuple):
    """A completed staging write that is not yet visible to readers."""

    folder: str
    rows: int


@dataclass(frozen=True)
class _VersionPointer:
    """A table's active versions and the files within them that have been replaced."""

    number: int = 0
    versions: Collection[str] = (_INITIAL_VERSION,)
    retired: Collection[str] = ()

    @classmethod
    def read(cls, table_dir: Folder) -> _VersionPointer:
        names = table_dir.glob(f"{_POINTER_FOLDER}/*.json")
        return cls(**json.loads(table_dir.read_text(names[-1]))) if names else cls()


def _accept_all_days(day: date | None) -> bool:
    return True


class Table:
    """A table defined by `spec` and stored under `path`.

    If `base` points to a Parquet file or directory with the declared columns, the table starts
    as a zero-copy clone: it includes the base rows but never writes to that location. A table
    with a base and no path is read-only.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        path: str | None,
        base: str | None = None,
    ):
        self.spark = spark
        self.spec = spec
        self.path = path
        self.base = base
        self._claim: FencingToken | None = None
        self._greatest_key: int | None = None
        self._keys: KeyFiles | None = None
        # The number of the last rewrite reflected in `_keys`, or None if the cache is stale.
        self._keys_as_of: int | None = None

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._folder.has(_SCHEMA_FILE)

    def is_untouched(self) -> bool:
        """Return whether the table has always been empty, as opposed to emptied by a purge."""
        return _VersionPointer.read(self._folder).number == 0 and self.read().isEmpty()

    def create(self) -> Table:
        """Create the table if it is missing. An existing schema is validated, never altered."""
        expected_schema = json.dumps(dict(self.spec.columns))
        if not self.exists():
            self._folder.write_text(_SCHEMA_FILE, expected_schema)
        elif (actual_schema := self._folder.read_text(_SCHEMA_FILE)) != expected_schema:
            raise ValueError(
                f"{self.path} is not a {self.spec.name} table; it holds {actual_schema}"
            )
        return self

    def claim(self) -> Table:
        """Acquire the fencing token for exclusive appends, valid until another run takes over.

        The first append does this implicitly. A job whose output depends on the table's contents
        must call it before reading.
        """
        self._claim = self._claim or FencingToken(self._folder, "appenders")
        return self

    def verify_claim(self) -> None:
        """Raise `Superseded` if a newer run has acquired the append token."""
        self.claim()._claim.verify()

    def read(self) -> DataFrame:
        """Return the current rows with the declared columns."""
        return (
            self.scan().select(*self.spec.columns) if self.path else self._read_base()
        )

    def scan(self, day_filter: DayFilter = _accept_all_days) -> DataFrame:
        """Return the current rows, including the lineage and day partition columns.

        Partitions rejected by `day_filter` are pruned without listing their files. This is an
        optimization, not a row filter: base rows from those days are still returned.
        """
        if self.path is None:
            return self.inherited()
        return (
            self.written(day_filter).union(self.inherited())
            if self.base
            else self.written(day_filter)
        )

    def since(self, cutoff: datetime | None) -> DataFrame:
        """Return rows from the day of `cutoff` on or with a null timestamp; all rows if None."""
        if cutoff is None:
            return self.scan()
        start_day = cutoff.date()
        day_col = F.col(self.spec.day)
        df = self.scan(lambda day: day is None or day >= start_day)
        return df.filter(day_col.isNull() | (day_col >= F.to_date(ntz_literal(cutoff))))

    def after(self, cutoff: datetime) -> DataFrame:
        """Return rows with a timestamp strictly after `cutoff`."""
        df = self.scan(lambda day: day is not None and day >= cutoff.date())
        return df.filter(F.col(self.spec.stamp) > ntz_literal(cutoff))

    def before(self, cutoff: datetime) -> DataFrame:
        """Return rows with a timestamp strictly before `cutoff`."""
        df = self.scan(lambda day: day is not None and day <= cutoff.date())
        return df.filter(F.col(self.spec.stamp) < ntz_literal(cutoff))

    def inherited(self) -> DataFrame:
        """Return the rows that a clone inherits from its base."""
        return self._conform(self._read_base())

    def written(self, day_filter: DayFilter = _accept_all_days) -> DataFrame:
        """Return the rows stored in the table's own directory, excluding a clone's base rows."""
        pointer = _VersionPointer.read(self._folder)
        retired = set(pointer.retired)
        dirs_with_retired, names = {name.rpartition("/")[0] for name in retired}, []
        for folder in self._data_folders(pointer, day_filter):
            names += (
                self._folder.glob(f"{folder}/*.parquet")
                if folder in dirs_with_retired
                else [folder]
            )
        if not names and not self.exists():
            raise FileNotFoundError(f"{self.path} holds no {self.spec.name} table")
        return self._read(name for name in names if name not in retired)

    def files(self, day_filter: DayFilter = _accept_all_days) -> list[DataFile]:
        """List the active data files read by `written`."""
        pointer = _VersionPointer.read(self._folder)
        retired = set(pointer.retired)
        return [
            DataFile(name, size, _parse_day(folder))
            for folder in self._data_folders(pointer, day_filter)
            for name, size in self._folder.sizes(f"{folder}/*.parquet").items()
            if name not in retired
        ]

    def read_files(self, files: Iterable[DataFile]) -> DataFrame:
        """Read only the given files, with the same schema as `scan`."""
        return self._read(file.name for file in files)

    def keys(self) -> DataFrame:
        """Return the key and natural key of each row.

        Only a few files are read, however often this run appends. This claims the table, so its
        files only need to be listed again after a rewrite.
        """
        token = self.claim()._claim
        rewrite_number = _VersionPointer.read(self._folder).number
        if rewrite_number != self._keys_as_of:
            if self._keys:
                self._keys.close()
            keys_df = self.scan().select(
                *dict.fromkeys([self.spec.key, *self.spec.natural_key])
            )
            self._keys, self._keys_as_of = (
                KeyFiles(keys_df, self.path, token),
                rewrite_number,
            )
        return self._keys.read()

    def greatest_key(self) -> int:
        """Return the maximum integer key, or 0. Claims the table, so one scan is enough."""
        if self._greatest_key is None:
            self._greatest_key = (
                self.claim().read().agg(F.max(self.spec.key)).first()[0] or 0
            )
        return self._greatest_key

    def append(
        self,
        df: DataFrame,
        split_by: Column | None = None,
        balance: bool = True,
        before_publish: Callable[[], None] | None = None,
    ) -> int:
        """Append `df` by column name and return the row count. Empty input adds no files.

        Args:
            split_by: Rows with different values of this expression go to separate files.
            balance: Whether to rebalance for even file sizes. Unnecessary for a single partition.
            before_publish: Called after staging. The rows are published only if it succeeds.
        """
        staged = self.stage(df, split_by, balance)
        if before_publish:
            try:
                before_publish()
            except Exception:
                self._claim.clear(staged.folder)
                raise
        return self.publish(staged)

    def stage(
        self, df: DataFrame, split_by: Column | None = None, balance: bool = True
    ) -> StagedWrite:
        """Write `df` to a staging directory hidden from readers (first phase of an append)."""
        token = self.claim()._claim
        staging_dir = token.staging_place()
        with token.held():
            return StagedWrite(
                staging_dir, self._write(df, staging_dir, split_by, balance=balance)
            )

    def publish(self, staged: StagedWrite) -> int:
        """Move staged files into the table (second phase of an append).

        This is only atomic per file: if interrupted, the remaining files are never published.
        """
        partition_glob = "/*=*" * bool(self.spec.day)
        published = []
        keys_as_of, self._keys_as_of = self._keys_as_of, None
        with self._claim.held():
            staged_files = [
                name
                for split_glob in ("", "/piece=*")
                for name in self._folder.glob(
                    f"{staged.folder}{partition_glob}{split_glob}/*.parquet"
                )
            ]
            for index, name in enumerate(staged_files if staged.rows else ()):
                _, _, *parts = name.split("/")
                folder = "/".join(
                    [f"{_VERSION}={_INITIAL_VERSION}", *parts[: bool(self.spec.day)]]
                )
                published.append(f"{folder}/{index}-{parts[-1]}")
                self._folder.rename(name, published[-1])
        # A run fenced before the listing finds no files, so no rename fails. Check explicitly.
        self._claim.verify()
        if published and self._keys:
            self._keys.add(published, staged.rows)
        self._keys_as_of = keys_as_of
        self._claim.clear(staged.folder)
        return staged.rows

    def replace(
        self,
        df: DataFrame,
        files: Collection[DataFile] | None = None,
        verify: Callable[[DataFrame], None] | None = None,
        arrange: bool = True,
    ) -> int:
        """Atomically replace the given files, or all files by default, with `df`.

        Args:
            verify: Validates the written rows before they become visible. May raise to abort.
            arrange: If false, `df` must have the schema of `scan` and is written with its
                existing partitioning and sort order.
        """
        if self.base and files is None:
            raise ValueError(
                f"The rows that {self.spec.name} inherits cannot be replaced"
            )
        token = FencingToken(self._folder, "rewriters")
        old_pointer = _VersionPointer.read(self._folder)
        replaced = {file.name for file in (self.files() if files is None else files)}
        if not replaced.isdisjoint(old_pointer.retired):
            raise ValueError(
                f"Some of these files of {self.spec.name} are replaced already"
            )
        version = f"{old_pointer.number + 1}-{uuid.uuid4().hex[:8]}"
        row_count = self._write(df, f"{_VERSION}={version}", arrange=arrange)
        if verify:
            verify(self._read([f"{_VERSION}={version}"]))

        retired = sorted(
            replaced.union(_filter_existing(self._folder, old_pointer.retired))
        )
        new_pointer = _VersionPointer(
            old_pointer.number + 1, [*old_pointer.versions, version], retired
        )
        staging_path = token.staging_place()
        self._folder.write_text(staging_path, json.dumps(asdict(new_pointer)))
        with token.held():
            self._folder.rename(
                staging_path, f"{_POINTER_FOLDER}/{new_pointer.number:010}.json"
            )
        return row_count

    @cached_property
    def _folder(self) -> Folder:
        if self.path is None:
            raise ValueError(f"{self.spec.name} is read-only here")
        return Folder(self.spark, self.path)

    @property
    def _day_column(self) -> dict[str, str]:
        return {self.spec.day: "date"} if self.spec.day else {}

    @property
    def _stored_columns(self) -> dict[str, str]:
        return {**self.spec.columns, **self.spec.lineage, **self._day_column}

    def _data_folders(
        self, pointer: _VersionPointer, day_filter: DayFilter
    ) -> list[str]:
        folders = self._folder.glob(f"{_VERSION}=*" + "/*=*" * bool(self.spec.day))
        active = set(pointer.versions)
        return [
            name
            for name in folders
            if _parse_version(name) in active and day_filter(_parse_day(name))
        ]

    def _read(self, names: Iterable[str]) -> DataFrame:
        reader = self.spark.read.schema(
            to_ddl({**self._stored_columns, _VERSION: "string"})
        )
        paths = (f"{self.path}/{name}" for name in names)
        return reader.option("basePath", self.path).parquet(*paths).drop(_VERSION)

    def _read_base(self) -> DataFrame:
        return self.spark.read.schema(to_ddl(self.spec.columns)).parquet(self.base)

    def _conform(self, df: DataFrame) -> DataFrame:
        """Reorder and cast columns to the storage schema. Only lineage columns may be missing."""
        spec = self.spec
        source_exprs = {name: f"`{name}`" for name in self._stored_columns}
        source_exprs |= dict.fromkeys(set(spec.lineage) - set(df.columns), "NULL")
        source_exprs |= dict.fromkeys(self._day_column, f"`{spec.stamp}`")
        types = self._stored_columns
        return df.selectExpr(
            *(
                f"CAST({expr} AS {types[name]}) AS `{name}`"
                for name, expr in source_exprs.items()
            )
        )

    def _write(
        self,
        df: DataFrame,
        folder: str,
        split_by: Column | None = None,
        arrange: bool = True,
        balance: bool = True,
    ) -> int:
        df = self._conform(df) if arrange else df
        partition_cols = list(self._day_column)
        if split_by is not None:
            df = df.withColumn("piece", split_by)
            partition_cols = [*partition_cols, "piece"]
        if partition_cols and arrange and balance:
            # Coalesce a small day partition into one file and split a large one across tasks.
            df = df.hint("rebalance", *partition_cols)
        observation = Observation()
        metrics = F.count("*").alias("rows"), F.max(self.spec.key).alias("key")
        df.observe(observation, *metrics).write.partitionBy(*partition_cols).parquet(
            f"{self.path}/{folder}"
        )
        if self._greatest_key is not None:
            self._greatest_key = max(self._greatest_key, observation.get["key"] or 0)
        return observation.get["rows"]


def find_obsolete_paths(spark: SparkSession, path: str) -> list[str]:
    """List the paths that no new read will use, for the table at `path` or the tables below it.

    These are replaced files and orphaned output from incomplete runs. A write that may still be
    in progress is excluded: it only counts as orphaned once a newer run has taken over.
    """
    root, obsolete_paths = Folder(spark, path), []
    for schema_file in root.glob(_SCHEMA_FILE) + root.glob(f"*/{_SCHEMA_FILE}"):
        table_dir = Folder(spark, f"{path}/{schema_file}".rpartition("/")[0])
        pointer = _VersionPointer.read(table_dir)
        orphaned = (
            name
            for name in table_dir.glob(f"{_VERSION}=*")
            if _parse_version(name) not in pointer.versions
            and int(_parse_version(name).partition("-")[0]) <= pointer.number
        )
        names = [
            *_filter_existing(table_dir, pointer.retired),
            *orphaned,
            *revoked(table_dir),
        ]
        obsolete_paths += [f"{table_dir.path}/{name}" for name in names]
    return obsolete_paths


def _filter_existing(table_dir: Folder, names: Collection[str]) -> list[str]:
    folders = {name.rpartition("/")[0] for name in names}
    existing = {
        name for folder in folders for name in table_dir.glob(f"{folder}/*.parquet")
    }
    return sorted(existing.intersection(names))


def _parse_version(folder: str) -> str:
    """Extract the version from a directory named `version=<version>[/<column>=<day>]`."""
    return folder.partition("/")[0].partition("=")[2]


def _parse_day(folder: str) -> date | None:
    value = folder.partition("/")[2].partition("=")[2]
    return None if value in ("", _NULL_PARTITION) else date.fromisoformat(value)
