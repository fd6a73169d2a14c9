"""A versioned Parquet table with atomic commits.

Overwriting a folder in place loses a partition if the job fails between delete and rename. Instead,
each load writes a new folder, then commits a small version file listing the current folders:

    versions/000000007.json
    data/load=<id>/sk_data=2026-01-01/verdict=accepted/*.parquet
    data/load=<id>/sk_data=<null>/verdict=rejected/*.parquet

Readers use the latest version. Incomplete writes are never referenced by a version, a running
report keeps reading its snapshot, and nothing is deleted. Assumes a single writer per table.
"""

import json
import uuid
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, datetime
from pathlib import PurePosixPath
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when
from pyspark.sql.types import LongType, StructType

from starmart.errors import ConcurrentWriteError, TableNotFoundError
from starmart.filesystem import FileSystem, format_sequence_filename
from starmart.operators.reshape import union_by_name
from starmart.operators.screening import REASON_COL
from starmart.schema import TableSpec, to_struct_type

# A value of the table's period (partition) column, as a string.
Period = str | None

_VERDICT = "verdict"
_ACCEPTED = "accepted"
_REJECTED = "rejected"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class BatchId(NamedTuple):
    """Identifies a writer's batch so that the table can detect replays."""

    writer: str
    batch: str


@dataclass(frozen=True)
class Folders:
    """Manifest of a table's data and quarantine paths.

    `by_period` maps each partition folder to its period. `mixed` maps each unpartitioned folder or
    file to the periods that have since been overwritten, which readers filter out.
    `fingerprints` identify, by content, the batches whose rejected rows are already quarantined.
    """

    by_period: dict[str, Period] = field(default_factory=dict)
    mixed: dict[str, list[Period]] = field(default_factory=dict)
    quarantine: list[str] = field(default_factory=list)
    fingerprints: list[str] = field(default_factory=list)

    def __add__(self, other: "Folders") -> "Folders":
        """Merge two manifests without duplicating the quarantined rows of a rerun batch."""
        is_rerun = not set(self.fingerprints).isdisjoint(other.fingerprints)
        rejected = Folders() if is_rerun else other
        return Folders(
            self.by_period | other.by_period,
            self.mixed | other.mixed,
            self.quarantine + rejected.quarantine,
            self.fingerprints + rejected.fingerprints,
        )

    def without(self, periods: Collection[Period]) -> "Folders":
        return replace(
            self,
            by_period={
                path: p for path, p in self.by_period.items() if p not in periods
            },
            mixed={
                path: [*dict.fromkeys([*replaced, *periods])]
                for path, replaced in self.mixed.items()
            },
        )

    def quarantine_only(self) -> "Folders":
        return replace(self, by_period={}, mixed={})

    def mixed_by_replaced(self) -> dict[tuple[Period, ...], list[str]]:
        """Group the `mixed` paths by their replaced periods, so each group needs only one scan."""
        groups = {}
        for path, replaced in self.mixed.items():
            groups.setdefault(tuple(replaced), []).append(path)
        return groups


class Table:
    """A snapshot of a table taken when it is opened, plus the commits made through this instance.

    The `before_commit` hook receives the table after new files are written but before they become
    visible. It may raise to abort the commit, for example when a maintenance window has closed.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        root: str,
        before_commit: Callable[["Table"], None] | None = None,
    ) -> None:
        self.spark = spark
        self.spec = spec
        self._files = FileSystem(spark, root)
        self.root = self._files.absolute(root)
        self._before_commit = before_commit
        self.version = self._files.newest_number(f"{self.root}/versions", ".json")
        metadata = (
            self._read_version(format_sequence_filename(self.version, ".json"))
            if self.version
            else {}
        )
        self.folders = Folders(**metadata.get("folders", {}))
        self._highest_key: int | None = metadata.get("highest_key")
        self._last_batches: dict[str, str] = metadata.get("last_batches", {})

    @property
    def exists(self) -> bool:
        return self.version > 0

    def create(self, adopt: str | None = None) -> "Table":
        """Create the table if it does not exist, either empty or over the Parquet data at `adopt`.

        External data is referenced in place and never modified (a zero-copy clone).
        """
        if not self.exists:
            mixed = {FileSystem(self.spark, adopt).absolute(adopt): []} if adopt else {}
            self._save(Folders(mixed=mixed), None if adopt else 0, {})
        return self

    def read(self) -> DataFrame:
        if not self.exists:
            raise TableNotFoundError(
                f"there is no table {self.spec.name} at {self.root}"
            )
        return self.scan(self.folders, self.spec.struct)

    def quarantined(self) -> DataFrame:
        """Return the quarantined rows with their rejection reasons."""
        schema = to_struct_type(self.spec.quarantine)
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        paths = [self._resolve(path) for path in self.folders.quarantine]
        return reader.parquet(*paths) if paths else self._empty(schema)

    def scan(self, folders: Folders, schema: StructType) -> DataFrame:
        """Read the given folders, committed or not. Period filters use partition pruning."""
        dfs = []
        if folders.by_period:
            reader = self.spark.read.schema(schema).option(
                "basePath", f"{self.root}/data"
            )
            paths = [self._resolve(path) for path in folders.by_period]
            dfs.append(reader.parquet(*paths).to(schema))
        for replaced, paths in folders.mixed_by_replaced().items():
            df = self.spark.read.schema(schema).parquet(*map(self._resolve, paths))
            dfs.append(df.filter(~self.in_periods(replaced)) if replaced else df)
        return union_by_name(dfs) if dfs else self._empty(schema)

    def split_files(self, file_uris: Collection[str]) -> tuple[Folders, Folders]:
        """Split an unpartitioned table's files into the given `input_file_name` URIs and the rest."""
        if not file_uris:
            return Folders(), self.folders
        requested = set(map(self._name_of, file_uris))
        current = set(map(self._name_of, self.read().inputFiles()))
        if not requested <= current:
            raise ValueError(f"{self.spec.name} has no file {min(requested - current)}")
        selected, remaining = (
            {path: [] for path in sorted(paths)}
            for paths in (requested, current - requested)
        )
        return Folders(mixed=selected), replace(self.folders, mixed=remaining)

    def extent(self, path: str) -> tuple[int, int]:
        """Return the file count and total size in bytes of one of the table's folders."""
        return self._files.extent(self._resolve(path))

    def in_periods(self, periods: Collection[Period]) -> Column:
        """Build a predicate matching `periods`. None matches null; the result is never null."""
        column = col(self.spec.period)
        data_type = self.spec.struct[self.spec.period].dataType
        is_listed = column.isin(
            [lit(period).cast(data_type) for period in periods if period is not None]
        )
        return (
            column.isNull() | is_listed
            if None in periods
            else column.isNotNull() & is_listed
        )

    def highest_key(self) -> Column:
        """Return the surrogate key high-water mark. Only external data requires a scan."""
        if self._highest_key is not None:
            return lit(self._highest_key).cast(LongType())
        return (
            self.read().agg(greatest(F.max(self.spec.surrogate_key), lit(0))).scalar()
        )

    def has_loaded(self, batch_id: BatchId | None) -> bool:
        """Return whether `batch_id` is the last batch committed by its writer."""
        return (
            batch_id is not None
            and self._last_batches.get(batch_id.writer) == batch_id.batch
        )

    def write(self, df: DataFrame, by_period: bool = True) -> Folders:
        """Stage rows in new folders, which are not visible to readers until committed.

        Rows with a non-null `reason` are quarantined in the same pass.
        """
        load_path = _new_load_path()
        period_cols = [self.spec.period] if by_period and self.spec.period else []
        has_reason_col = REASON_COL in set(df.columns) - set(self.spec.columns)
        if has_reason_col or period_cols or self.spec.order:
            is_rejected = col(REASON_COL).isNotNull() if has_reason_col else lit(False)
            df = df.withColumn(
                _VERDICT, when(is_rejected, _REJECTED).otherwise(_ACCEPTED)
            )
            # Spark sorts by the partition columns, which is much faster with high cardinality first.
            partition_cols = [*period_cols, _VERDICT]
            sorted_df = df.sortWithinPartitions(*partition_cols, *self.spec.order)
            sorted_df.write.partitionBy(partition_cols).parquet(
                self._resolve(load_path)
            )
        else:
            df.write.parquet(self._resolve(f"{load_path}/{_VERDICT}={_ACCEPTED}"))
        return self._list_load(load_path, by_period=bool(period_cols))

    def write_period(self, df: DataFrame, period: Period) -> Folders:
        """Stage pre-sorted rows for one existing period, like `write` but without re-sorting."""
        load_path = folder = _new_load_path()
        # An empty-string period has no partition folder, so its value stays in the data files.
        if partition_paths := [
            path for path, p in self.folders.by_period.items() if p == period
        ]:
            folder = f"{load_path}/{PurePosixPath(partition_paths[0]).parent.name}"
            df = df.drop(self.spec.period)
        # A `_SUCCESS` marker in this folder would count as one of the partition's files.
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        writer.parquet(self._resolve(f"{folder}/{_VERDICT}={_ACCEPTED}"))
        return self._list_load(load_path, by_period=bool(partition_paths))

    def commit(
        self,
        folders: Folders,
        highest_key: int | None = None,
        batch_id: BatchId | None = None,
    ) -> None:
        """Atomically commit `folders` as the table's contents and record the batch ID."""
        if self._before_commit:
            self._before_commit(self)
        known_keys = [
            key for key in (self._highest_key, highest_key) if key is not None
        ]
        last_batches = self._last_batches | dict([batch_id] if batch_id else [])
        self._save(folders, max(known_keys, default=None), last_batches)

    def _list_load(self, load_path: str, by_period: bool) -> Folders:
        """List the data and quarantine folders written under `load_path`."""
        parents = [load_path]
        if by_period:
            parents = [
                f"{load_path}/{name}"
                for name in self._files.names(self._resolve(load_path))
            ]

        def list_folders(verdict: str) -> list[str]:
            paths = (f"{parent}/{_VERDICT}={verdict}" for parent in parents)
            return [path for path in paths if self._files.exists(self._resolve(path))]

        accepted = list_folders(_ACCEPTED)
        quarantine = list_folders(_REJECTED)
        if by_period:
            return Folders(
                {path: _parse_period(path) for path in accepted}, {}, quarantine
            )
        return Folders({}, {path: [] for path in accepted}, quarantine)

    def _save(
        self, folders: Folders, highest_key: int | None, last_batches: dict[str, str]
    ) -> None:
        version = self.version + 1
        metadata = {
            "version": version,
            "schema": self.spec.struct.simpleString(),
            "folders": asdict(folders),
            "highest_key": highest_key,
            "last_batches": last_batches,
        }
        text = json.dumps(metadata, indent=1)
        try:
            self._files.create_text(
                f"{self.root}/versions",
                format_sequence_filename(version, ".json"),
                text,
            )
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"{self.spec.name} changed after it was opened"
            ) from exc
        self.version, self.folders = version, folders
        self._highest_key, self._last_batches = highest_key, last_batches

    def _read_version(self, filename: str) -> dict:
        return json.loads(self._files.read_text(f"{self.root}/versions/{filename}"))

    def _resolve(self, path: str) -> str:
        """Return the absolute path. Managed paths are relative so that the table can be moved."""
        return f"{self.root}/{path}" if is_managed_path(path) else path

    def _name_of(self, uri: str) -> str:
        return unquote(uri).replace(":///", ":/", 1).removeprefix(f"{self.root}/")

    def _empty(self, schema: StructType) -> DataFrame:
        return self.spark.range(1).limit(0).to(schema)


def is_managed_path(path: str) -> bool:
    """Return whether a folder or file is managed (written by the table) rather than external."""
    return path.startswith("data/")


def _new_load_path() -> str:
    return f"data/load={datetime.now(UTC):%Y%m%dT%H%M%S}_{uuid.uuid4().hex[:12]}"


def _parse_period(path: str) -> Period:
    value = PurePosixPath(path).parent.name.partition("=")[2]
    return None if value == _NULL_PARTITION else unquote(value)
