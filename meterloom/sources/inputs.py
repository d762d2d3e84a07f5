"""Input tables and their schemas."""

from datetime import date, timedelta
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterloom.functions.dates import utc_midnight
from meterloom.toolkit.joins import materialize_small_table
from meterloom.toolkit.staging import run_concurrently

_FEED_ROW_SCHEMA = "utility string, src_rank int, file_date date, path string, row_no bigint, received_at timestamp"
_FILE_SCHEMA = "path string, modified_at timestamp"

SCHEMAS = {
    "utility_profiles": (
        "utility string, acct_len int, ldc_code int, read_type int, in_all boolean, "
        "output_folder string, snapshot_folder string"
    ),
    "feed_patterns": "utility string, feed string, src_rank int, folder string, prefix_len int",
    "submissions": (
        "utility string, row_no bigint, account string, day_submitted string, rfp_name string, broker string"
    ),
    "usage_reads": (
        f"{_FEED_ROW_SCHEMA}, account string, from_date string, to_date string, projected_usage double, "
        "total_usage double, ldc string, meter_no string, rate_class string, remark string"
    ),
    "account_responses": f"{_FEED_ROW_SCHEMA}, account string, description string, reason string",
    "master_workbooks": f"{_FILE_SCHEMA}, content binary",
    "feed_files": f"{_FILE_SCHEMA}, content binary",
    "snapshot_files": _FILE_SCHEMA,
    "snapshot_lines": "path string, line_no bigint, line string",
    "published_reports": _FILE_SCHEMA,
}

CONFIGURATION_TABLES = ("utility_profiles", "feed_patterns")
FEED_TABLES = ("usage_reads", "account_responses")

# By default, the file stream source ignores files more than a week older than the newest one it has seen.
# Late-arriving files may keep their original timestamp when copied in, so effectively disable that limit.
ANY_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}
_BATCH_LIMIT_OPTIONS = {"maxBytesPerTrigger": 1 << 40}


class InputError(ValueError):
    """Raised when the inputs are missing or invalid for the requested job."""


class Inputs:
    """A job's input tables, accessed by name: ``inputs["submissions"]``.

    Each name resolves to the DataFrame passed for it, falling back to ``<folder>/<name>.parquet``. Tables
    are loaded lazily, so a job requires only the ones it reads.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **tables: DataFrame
    ):
        if unknown := sorted(tables.keys() - SCHEMAS.keys()):
            raise InputError(f"Unknown input tables: {', '.join(unknown)}")
        self.spark = spark
        self._folder = folder
        self._given = tables
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            if name in self._given:
                df = self._given[name]
            else:
                df = self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))
            self._opened[name] = (
                materialize_small_table(df) if name in CONFIGURATION_TABLES else df
            )
        return self._opened[name]

    def stream(self, name: str, **options: str | int) -> DataFrame:
        """Return the streaming DataFrame passed for ``name``, or stream the table's files with ``stream_table``."""
        if name in self._given:
            if not self._given[name].isStreaming:
                raise InputError(f"{name} must be a streaming DataFrame")
            return self._given[name]
        # The file stream source rejects a path to a single file, but accepts a glob that matches it.
        return stream_table(
            self.spark, name, self._path(name).removesuffix("t") + "[t]", **options
        )

    def replacing(self, **tables: DataFrame) -> "Inputs":
        """Return a copy of these inputs with the given tables overridden."""
        updated = Inputs(self.spark, self._folder, **{**self._given, **tables})
        updated._opened = {
            name: df for name, df in self._opened.items() if name not in tables
        }
        return updated

    def received_by(self, as_of_date: date) -> "Inputs":
        """Return the inputs as of the end of ``as_of_date`` (UTC), excluding feed rows received later."""
        is_received = F.col("received_at") < utc_midnight(
            as_of_date + timedelta(days=1)
        )
        return self.replacing(
            **{name: self[name].filter(is_received) for name in FEED_TABLES}
        )

    def require(self, *names: str) -> None:
        """Raise ``InputError`` if a table is missing a column, which the Parquet reader would silently read as null."""
        missing = run_concurrently(
            self.spark, [partial(self._missing_columns, name) for name in names]
        )
        if errors := [
            f"{name} lacks {', '.join(columns)}"
            for name, columns in zip(names, missing)
            if columns
        ]:
            raise InputError("; ".join(errors))

    def _missing_columns(self, name: str) -> list[str]:
        try:
            df = (
                self._given[name]
                if name in self._given
                else self.spark.read.parquet(self._path(name))
            )
        except AnalysisException as error:
            raise InputError(
                f"Cannot open table {name} at {self._path(name)}"
            ) from error
        return [
            column
            for column in StructType.fromDDL(SCHEMAS[name]).fieldNames()
            if column not in df.columns
        ]

    def _path(self, name: str) -> str:
        if self._folder is None:
            raise InputError(f"No DataFrame and no folder was given for table {name}")
        return f"{str(self._folder).rstrip('/')}/{name}.parquet"


def stream_table(
    spark: SparkSession, name: str, path_glob: str, **options: str | int
) -> DataFrame:
    """Stream an input table from the Parquet files matching ``path_glob`` as they arrive.

    ``options`` are passed to Spark's file source. The defaults split a large backlog into micro-batches,
    so a failure does not reprocess all of it.
    """
    reader = spark.readStream.options(
        **ANY_FILE_AGE_OPTIONS | (options or _BATCH_LIMIT_OPTIONS)
    )
    return reader.schema(SCHEMAS[name]).parquet(path_glob)
