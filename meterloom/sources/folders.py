"""Load filesystem folders as the file tables that jobs consume. All paths are relative to a common root.

Spark does not list names that start with ``_`` or ``.``, and streaming reads skip empty files.
"""

from collections.abc import Iterable
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.functions.paths import WORKBOOK_SUFFIX
from meterloom.sources.inputs import (
    ANY_FILE_AGE_OPTIONS,
    CONFIGURATION_TABLES,
    SCHEMAS,
    InputError,
    Inputs,
)
from meterloom.sources.snapshots import get_latest_snapshot_files
from meterloom.toolkit.folders import (
    exists,
    to_absolute_uri,
    get_input_files,
    escape_glob,
)
from meterloom.toolkit.joins import materialize_small_table
from meterloom.toolkit.ordering import number_rows

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_configuration(spark: SparkSession, root: str) -> Inputs:
    """Read ``utility_profiles.csv`` and ``feed_patterns.csv``, which define a file share's folders, from its root."""
    if missing := [
        f"{name}.csv"
        for name in CONFIGURATION_TABLES
        if not exists(spark, f"{root}/{name}.csv")
    ]:
        raise InputError(f"{root} lacks {', '.join(missing)}")
    reader = spark.read.options(header=True, enforceSchema=False, mode="FAILFAST")
    return Inputs(
        spark,
        **{
            name: reader.csv(f"{root}/{name}.csv", SCHEMAS[name])
            for name in CONFIGURATION_TABLES
        },
    )


def load_inputs_from_folders(
    spark: SparkSession, root: str, submissions_folder: str, output_root: str
) -> Inputs:
    """Load the inputs for a run that starts from workbooks. Published reports are read from ``output_root``."""
    inputs = read_configuration(spark, root)
    inputs = inputs.replacing(
        feed_files=read_files(
            spark, root, _collect_config_values(inputs["feed_patterns"], "folder")
        )
    )
    return with_submissions_and_reports(inputs, root, submissions_folder, output_root)


def with_submissions_and_reports(
    inputs: Inputs, root: str, submissions_folder: str, output_root: str
) -> Inputs:
    """Add the submission workbooks and the reports already published under ``output_root``."""
    report_folders = _collect_config_values(inputs["utility_profiles"], "output_folder")
    return inputs.replacing(
        master_workbooks=read_files(inputs.spark, root, [submissions_folder]),
        published_reports=read_files(inputs.spark, output_root, report_folders),
    )


def with_snapshot_folders(inputs: Inputs, root: str) -> Inputs:
    """Add the snapshot folders configured in the profiles. Only the latest file per utility is opened."""
    profiles_df = inputs["utility_profiles"]
    files_df = read_files(
        inputs.spark, root, _collect_config_values(profiles_df, "snapshot_folder")
    )
    latest_paths = _collect_config_values(
        get_latest_snapshot_files(files_df, profiles_df), "path"
    )
    return inputs.replacing(
        snapshot_files=files_df,
        snapshot_lines=read_csv_lines(inputs.spark, root, latest_paths),
    )


def with_watched_feeds(inputs: Inputs, root: str) -> Inputs:
    """Add the folders configured in ``feed_patterns`` as a streaming source that emits each new file once."""
    # Hadoop removes one level of escapes when it expands the braces, so folders are escaped twice.
    folders = sorted(_collect_config_values(inputs["feed_patterns"], "folder"))
    escaped_folders = [
        escape_glob(escape_glob(folder)).replace(",", r"\,") for folder in folders
    ]
    folder_globs = ",".join(
        f"{folder}/*{WORKBOOK_SUFFIX}" for folder in escaped_folders
    )
    reader = (
        inputs.spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(**ANY_FILE_AGE_OPTIONS)
    )
    files_df = reader.load(escape_glob(root) + "/{" + folder_globs + "}")
    return inputs.replacing(feed_files=_to_file_table(files_df, root))


def read_files(spark: SparkSession, root: str, folders: Iterable[str]) -> DataFrame:
    """Recursively read ``folders`` into ``path``, ``modified_at`` and ``content``, skipping missing folders.

    Content is read only if a query uses it, and filters on ``path`` apply before files are opened. Spark's
    scan skips empty files, so they are recovered from its file listing with a null ``modified_at``.
    """
    folders = set(folders)
    top_level_folders = [
        folder
        for folder in folders
        if not any(folder.startswith(f"{other}/") for other in folders)
    ]
    reader = (
        spark.read.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", True)
    )
    scan_df = reader.load(_existing(spark, root, top_level_folders))
    files_df = _to_file_table(scan_df, root)
    listing_df = spark.createDataFrame(
        pa.table({"uri": pa.array(get_input_files(scan_df), pa.string())})
    )
    empty_files_df = listing_df.select(_relative_path(spark, root, "uri")).join(
        files_df, "path", "left_anti"
    )
    return files_df.unionByName(
        materialize_small_table(empty_files_df).withColumn("content", F.lit(b"")),
        allowMissingColumns=True,
    )


def read_csv_lines(spark: SparkSession, root: str, paths: Iterable[str]) -> DataFrame:
    """Read the non-empty lines after each header as ``path``, ``line_no`` and ``line``. Large files are split."""
    lines_df = spark.read.text(_existing(spark, root, paths)).select(
        _relative_path(spark, root),
        F.col("value").alias("line"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
    )
    numbered_df = number_rows(lines_df, ["path"], ["split", "place"], "line_no")
    return numbered_df.filter("line_no > 1 AND line != ''").select(
        "path", "line_no", "line"
    )


def _collect_config_values(config_df: DataFrame, column: str) -> set[str]:
    return {value for (value,) in config_df.select(column).collect()}


def _existing(spark: SparkSession, root: str, paths: Iterable[str]) -> list[str]:
    full_paths = sorted(f"{root}/{path}" for path in paths)
    return [escape_glob(path) for path in full_paths if exists(spark, path)]


def _to_file_table(files_df: DataFrame, root: str) -> DataFrame:
    modified_at = F.col("modificationTime").alias("modified_at")
    return files_df.select(
        _relative_path(files_df.sparkSession, root), modified_at, "content"
    )


def _relative_path(
    spark: SparkSession, root: str, uri_col: str = "_metadata.file_path"
) -> Column:
    root_path = unquote(urlsplit(to_absolute_uri(spark, str(root))).path).rstrip("/")
    encoded_path = F.regexp_replace(uri_col, r"\A[^:]+:(//[^/]*)?", "")
    # Escape "+" first: it is literal in a URI path, but url_decode treats it as a form-encoded space.
    absolute_path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    return F.substr(absolute_path, F.lit(len(root_path) + 2)).alias("path")
