"""Custom exceptions raised by starmart jobs."""


class StarmartError(Exception):
    """Base class for all starmart exceptions."""


class DataError(StarmartError, ValueError):
    """A non-retryable error caused by the data."""


class SourceError(DataError):
    """A source or one of its required columns is missing or ambiguous."""


class CheckFailedError(DataError):
    """A constraint was violated or a quality check failed."""


class BatchRejectedError(DataError):
    """An upsert rejected an entire batch and left the target table unchanged."""

    def __init__(
        self,
        table: str,
        row_count: int,
        duplicate_key_count: int,
        invalid_row_count: int,
    ) -> None:
        super().__init__(
            f"{table} refused a batch of {row_count} rows: "
            f"{duplicate_key_count} keys repeat and {invalid_row_count} rows do not fit"
        )
        self.rows = row_count
        self.repeated_keys = duplicate_key_count
        self.unfit_rows = invalid_row_count


class TableNotFoundError(DataError):
    """A table was read before it was created."""


class ConcurrentWriteError(StarmartError):
    """Another writer committed to the table after it was opened."""


class LoadAbortedError(StarmartError):
    """A load was aborted before it published its files."""


class IncompleteExportError(StarmartError):
    """A database table's row count does not match the number of rows exported."""
