"""Parquet storage for the five report tables, indexed by utility, quarter and RFP.

Partitioning by RFP would create millions of small files in directories named with free text. Instead,
rows are written to ``<dataset>/quarter=/run_id=/shard=``, where the shard is a hash of the RFP, and
sorted by RFP. An index maps each slice (one RFP's rows for a quarter) to its run and shard. Readers only
see indexed rows, so writing the index row publishes a slice atomically across all five tables.
"""

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterloom.functions.amounts import total
from meterloom.keys import RFP_KEY
from meterloom.operators.summaries import MONTH_COLUMNS
from meterloom.sinks.tables import KeyedTable
from meterloom.toolkit.folders import COMPRESSION_OPTIONS, exists
from meterloom.toolkit.grouping import compute_task_count
from meterloom.toolkit.joins import (
    hot_keys,
    join_skewed,
    materialize_small_table,
    with_salt,
)
from meterloom.toolkit.staging import run_concurrently, unsorted_writer

_RFP_ACCOUNT_SCHEMA = "utility string, rfp_name string, account string"
REPORT_SCHEMAS = {
    "account_status": f"{_RFP_ACCOUNT_SCHEMA}, row_no bigint, status string, description string, reason string",
    "usage_by_rfp": (
        f"{_RFP_ACCOUNT_SCHEMA}, src_rank int, file_date date, path string, row_no bigint, submission_row bigint, "
        "from_date string, to_date string, usage double, ldc string, meter_no string, rate_class string, "
        "remark string, broker string"
    ),
    "cal_summary": f"{_RFP_ACCOUNT_SCHEMA}, "
    + ", ".join(f"{month} double" for month in MONTH_COLUMNS),
    "monthly_usage": f"{_RFP_ACCOUNT_SCHEMA}, attr date, attr_days_sum bigint, prorated_use double",
    "ts_summary": f"{_RFP_ACCOUNT_SCHEMA}, attr date, attr_days_sum bigint, month_days int, prorated_use double",
}

SLICE_KEY = ["utility", "quarter", "rfp_name"]
INDEX_SCHEMA = (
    "utility string, quarter string, rfp_name string, run_id string, shard int"
)


@dataclass(frozen=True)
class Location:
    """A run's output location and shard layout. ``large_rfps`` are salted across multiple write tasks."""

    quarter: str
    run_id: str
    n_shards: int
    large_rfps: DataFrame

    @classmethod
    def new(cls, quarter: str, rfps: DataFrame) -> "Location":
        """Create a unique location, sized from the ``n_submissions`` and ``delivered_rows`` of ``rfps``."""
        spark = rfps.sparkSession
        rfp_size = F.col("n_submissions") + F.col("delivered_rows")
        (n_rows,), large_rfps = run_concurrently(
            spark,
            [
                rfps.agg(total(rfp_size)).first,
                lambda: materialize_small_table(hot_keys(rfps, RFP_KEY, rfp_size)),
            ],
        )
        return cls(
            quarter,
            f"run{uuid.uuid4().hex[:16]}",
            compute_task_count(spark, n_rows),
            large_rfps,
        )

    def shard(self) -> Column:
        """Return an expression that hashes the RFP key to a shard number."""
        return F.pmod(F.xxhash64(*RFP_KEY), F.lit(self.n_shards)).cast("int")

    def assign_to(self, rfps: DataFrame) -> DataFrame:
        """Build index rows by adding ``quarter``, ``run_id`` and ``shard`` to ``rfps``."""
        return rfps.withColumns(
            {
                "quarter": F.lit(self.quarter),
                "run_id": F.lit(self.run_id),
                "shard": self.shard(),
            }
        )


class ReportTables:
    """Reads and writes the Parquet files. Lookups take index rows: utility, quarter, RFP, run and shard."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root

    def write(self, dataset: str, rows: DataFrame, location: Location) -> None:
        """Write ``rows`` to one table. Each task sorts one shard plus its salted share of the large RFPs."""
        columns = StructType.fromDDL(REPORT_SCHEMAS[dataset]).fieldNames()
        salted = with_salt(
            rows.select(*columns, location.shard().alias("shard")),
            RFP_KEY,
            location.large_rfps,
            columns,
        )
        repartitioned = salted.repartitionById(
            location.n_shards, (F.col("shard") + F.col("_salt")).cast("int")
        )
        writer = (
            repartitioned.drop("_salt")
            .sortWithinPartitions("shard", "rfp_name", "account")
            .write.options(**COMPRESSION_OPTIONS)
        )
        writer.partitionBy("shard").parquet(
            self._run_folder(dataset, location.quarter, location.run_id)
        )

    def written(self, dataset: str, location: Location) -> DataFrame:
        """Return the rows a run wrote to one table, including rows that are not yet indexed."""
        return self._scan(
            dataset, self._run_folder(dataset, location.quarter, location.run_id)
        )

    def write_in_place(self, dataset: str, rows: DataFrame, location: Location) -> None:
        """Write ``rows`` selected from a ``written`` table, which need no further shuffle or sort."""
        sharded = rows.select(
            *StructType.fromDDL(REPORT_SCHEMAS[dataset]).names,
            location.shard().alias("shard"),
        )
        writer = unsorted_writer(sharded).options(**COMPRESSION_OPTIONS)
        writer.partitionBy("shard").parquet(
            self._run_folder(dataset, location.quarter, location.run_id)
        )

    def read(self, dataset: str, index: DataFrame) -> DataFrame:
        """Return the stored rows for the slices in ``index``."""
        join_keys = ["run_id", "shard", *SLICE_KEY]
        return join_skewed(
            self._scan(dataset), index.select(*join_keys), join_keys, "left_semi"
        )

    def fetch(self, dataset: str, index_entry: Mapping) -> DataFrame:
        """Return the stored rows for one slice, listing and scanning only its shard."""
        folder = f"{self._run_folder(dataset, index_entry['quarter'], index_entry['run_id'])}/shard={index_entry['shard']}"
        slice_filter = (F.col("utility") == index_entry["utility"]) & (
            F.col("rfp_name") == index_entry["rfp_name"]
        )
        return self._scan(dataset, folder).filter(slice_filter)

    def sizes(self, index: DataFrame) -> DataFrame:
        """Return ``n_rows`` and ``n_accounts`` per indexed slice, run and ``dataset``, omitting empty ones."""
        group_keys = [*SLICE_KEY, "run_id", "dataset"]
        tables = [
            self._scan(name).withColumn("dataset", F.lit(name))
            for name in REPORT_SCHEMAS
        ]
        counts = (
            reduce(
                DataFrame.unionByName,
                [df.select(*group_keys, "account") for df in tables],
            )
            .groupBy(*group_keys)
            .agg(
                F.count("*").alias("n_rows"),
                F.count_distinct("account").alias("n_accounts"),
            )
        )
        return counts.join(index, [*SLICE_KEY, "run_id"], "left_semi")

    def _run_folder(self, dataset: str, quarter: str, run_id: str) -> str:
        return f"{self._root}/{dataset}/quarter={quarter}/run_id={run_id}"

    def _scan(self, dataset: str, folder: str | None = None) -> DataFrame:
        base_path = f"{self._root}/{dataset}"
        folder = folder or base_path
        reader = self._spark.read.schema(
            f"{REPORT_SCHEMAS[dataset]}, quarter string, run_id string, shard int"
        )
        return (
            reader.option("basePath", base_path).parquet(folder)
            if exists(self._spark, folder)
            else reader.parquet()
        )


class ReportSlices:
    """Current report data for all RFPs, with support for fetching or replacing individual slices."""

    def __init__(self, spark: SparkSession, root: str):
        self._tables = ReportTables(spark, root)
        self._index = KeyedTable(spark, f"{root}/index", SLICE_KEY, INDEX_SCHEMA)

    def replace(
        self, rfps: DataFrame, get_table: Callable[[str], DataFrame], location: Location
    ) -> None:
        """Replace the quarter's slices for ``rfps``, even those that are now empty. Other slices are unchanged.

        ``get_table`` returns the DataFrame for a dataset name.
        """

        def write_dataset(dataset: str) -> None:
            self._tables.write(dataset, get_table(dataset), location)

        run_concurrently(
            rfps.sparkSession,
            [partial(write_dataset, dataset) for dataset in REPORT_SCHEMAS],
        )
        self._index.upsert(location.assign_to(rfps.select(*RFP_KEY)))

    def read(self, dataset: str) -> DataFrame:
        """Read one of the five tables across all slices."""
        return self._tables.read(dataset, self._index.read()).drop("run_id", "shard")

    def fetch(
        self, dataset: str, utility: str, quarter: str, rfp_name: str
    ) -> DataFrame:
        """Return one RFP's rows from one table. Raises ``KeyError`` if the RFP has no slice in that quarter."""
        slice_filter = (
            (F.col("utility") == utility)
            & (F.col("quarter") == quarter)
            & (F.col("rfp_name") == rfp_name)
        )
        index_entry = self._index.read().filter(slice_filter).first()
        if index_entry is None:
            raise KeyError((utility, quarter, rfp_name))
        return self._tables.fetch(dataset, index_entry).drop("run_id", "shard")

    def sizes(self) -> DataFrame:
        """Return ``n_rows`` and ``n_accounts`` per slice and ``dataset``, omitting empty ones."""
        return self._tables.sizes(self._index.read()).drop("run_id")
