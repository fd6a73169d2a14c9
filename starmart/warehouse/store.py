"""A file-based warehouse: a root directory with one subdirectory per table."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from urllib.parse import quote

from pyspark.sql import SparkSession

from starmart.filesystem import FileSystem
from starmart.schema import ALL_TABLES, TableSpec
from starmart.star import Star
from starmart.warehouse.table import Table


@dataclass(frozen=True)
class Warehouse:
    """Stateless access to the tables under `root`. Each table receives the `before_commit` hook."""

    spark: SparkSession
    root: str
    before_commit: Callable[[Table], None] | None = None

    def table(self, spec: TableSpec) -> Table:
        """Open a table at its latest version."""
        return Table(self.spark, spec, f"{self.root}/{spec.name}", self.before_commit)

    def create_tables(self) -> None:
        """Create the five star schema tables if they do not exist."""
        for spec in ALL_TABLES:
            self.table(spec).create()

    def start_of_run(self, run_id: str, now: datetime) -> datetime:
        """Get or record a run's first start time, so restarts reuse its load time and batch."""
        fs = FileSystem(self.spark, self.root)
        runs_dir = f"{self.root}/runs"
        filename = f"run-{quote(run_id, safe='')}"
        if not fs.exists(f"{runs_dir}/{filename}"):
            fs.create_text(runs_dir, filename, now.isoformat())
        return datetime.fromisoformat(fs.read_text(f"{runs_dir}/{filename}"))

    def star(self) -> Star:
        return Star(lambda spec: self.table(spec).read())
