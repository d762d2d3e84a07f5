"""The tables of a pricing run and the dependencies between them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterloom.functions.text import account_key
from meterloom.keys import ACCOUNT_KEY, RFP_KEY
from meterloom.operators import decisions, status, summaries, usage
from meterloom.operators.lookback import Lookback
from meterloom.operators.profiles import normalize_feed_accounts, with_profile
from meterloom.operators.proration import get_unproratable_reads
from meterloom.operators.submissions import (
    clean_submissions,
    normalize_submissions,
    get_usage_attribution,
)
from meterloom.settings import RunSettings
from meterloom.sources.inputs import Inputs
from meterloom.toolkit.grouping import Dealt, Grouping
from meterloom.toolkit.joins import (
    join_salting_only_hot_keys,
    join_spread_rows,
    join_skewed,
    materialize_small_table,
)
from meterloom.toolkit.staging import locked_cached_property, stage

# A filtered run broadcasts a 64-bit hash for each submission it covers. Above this limit, runs are not filtered.
MAX_FILTERED_SUBMISSIONS = 2_000_000


class PricingRun:
    """A pricing run over all utilities, or those whose profile matches ``utility_filter``.

    Each table is a lazy plan, which is cheapest when only one is needed. Jobs that need several
    should use ``StagedPricingRun``.
    """

    def __init__(
        self,
        inputs: Inputs,
        settings: RunSettings,
        utility_filter: Column | None = None,
    ):
        self.spark = inputs.spark
        self.inputs = inputs
        self.settings = settings.dated()
        profiles = inputs["utility_profiles"]
        self.profiles = (
            profiles
            if utility_filter is None
            else materialize_small_table(profiles.filter(utility_filter))
        )

    @locked_cached_property
    def lookback(self) -> Lookback:
        """Each utility's lookback window for submission dates and file dates."""
        return Lookback.of(self.inputs["submissions"], self.profiles, self.settings)

    @locked_cached_property
    def submissions(self) -> DataFrame:
        """The cleaned submissions within the lookback window."""
        cleaned_df = clean_submissions(
            self.inputs["submissions"], self.profiles, self.lookback.longest_sheet
        )
        return self._shared(
            self.lookback.since_start(cleaned_df, "day_submitted"), "submissions"
        )

    @locked_cached_property
    def raw_reads(self) -> DataFrame:
        """The raw usage rows within the lookback window."""
        return self.lookback.within(self.inputs["usage_reads"])

    @locked_cached_property
    def reads(self) -> DataFrame:
        """The deduplicated reads, with the detail columns of their first delivery."""
        return self._reads.rows

    @locked_cached_property
    def read_amounts(self) -> DataFrame:
        """The deduplicated reads, possibly without the detail columns."""
        return self._read_amounts.rows

    @locked_cached_property
    def accounts(self) -> DataFrame:
        """Each account's first submission and its Back / Not Back status.

        ``n_reads`` includes duplicates here. This avoids shuffling the feed, and only three columns are scanned.
        """
        normalized_reads = normalize_feed_accounts(self.raw_reads, self.profiles)
        return self._shared(
            status.label_account_status(self.submissions, normalized_reads), "accounts"
        )

    @locked_cached_property
    def rfps(self) -> DataFrame:
        """Like ``completeness`` but much cheaper, because ``delivered_rows`` counts reads without deduplicating."""
        rfps = status.compute_rfp_completeness(self.submissions, self.accounts)
        return rfps.withColumnRenamed("joined_reads", "delivered_rows")

    @locked_cached_property
    def responses(self) -> DataFrame:
        """The responses within the lookback window that have an account, with normalized account keys."""
        return normalize_feed_accounts(
            self.lookback.within(self.inputs["account_responses"]), self.profiles
        )

    @locked_cached_property
    def account_status(self) -> DataFrame:
        """The accounts with the utility's first response."""
        accounts = self.accounts.select(*ACCOUNT_KEY, "row_no", "rfp_name", "status")
        return status.with_first_response(accounts, self.responses)

    @locked_cached_property
    def usage_by_rfp(self) -> DataFrame:
        """The reads joined to submissions by account, one row per read and submission."""
        return self._reads_of(self.submissions)

    @locked_cached_property
    def unprorated_reads(self) -> DataFrame:
        """The ``usage_by_rfp`` rows that cannot be prorated, with the ``cause``. Only these few rows are shuffled."""
        unproratable_df = get_unproratable_reads(
            with_profile(self.raw_reads, self.profiles, "read_type"),
            self.settings.date_forms,
        )
        reads = stage(
            usage.first_deliveries(unproratable_df, self.profiles), "unprorated-reads"
        )
        joined_df = usage.join_reads_to_rfps(
            reads,
            self.submissions,
            usage.count_rows_per_account(reads, self._submitted()),
        )
        return get_unproratable_reads(joined_df, self.settings.date_forms)

    @locked_cached_property
    def completeness(self) -> DataFrame:
        """Counts of accounts, missing accounts and distinct reads per RFP."""
        return status.compute_rfp_completeness(
            self.submissions,
            status.label_account_status(self.submissions, self.read_amounts),
        )

    @locked_cached_property
    def monthly_usage(self) -> DataFrame:
        """Usage per submitted account and calendar month."""
        return self._months.rows

    @locked_cached_property
    def calendar_profile(self) -> DataFrame:
        """Each account's typical-year usage profile."""
        return self._profile.rows

    @locked_cached_property
    def cal_summary(self) -> DataFrame:
        """The typical-year profile pivoted to one row per account and one column per month."""
        return self._profile.map(summaries.typical_year_wide).rows

    @locked_cached_property
    def ts_summary(self) -> DataFrame:
        """The account-months that are fully covered by reads."""
        return summaries.filter_complete_months(self.monthly_usage)

    @locked_cached_property
    def month_numbers(self) -> DataFrame:
        """The month numbers used as typical-year column headers in each utility's workbooks."""
        return summaries.month_numbers(self.monthly_usage)

    @locked_cached_property
    def sheet_sizes(self) -> DataFrame:
        """Row counts for the five report sheets, and ``total_use``, per RFP."""
        usage_sheet_sizes = (
            summaries.compute_account_totals(self.monthly_usage)
            .groupBy(*RFP_KEY)
            .agg(
                F.count("*").alias("cal_rows"),
                F.count("*").alias("tab_rows"),
                F.sum("full_months").alias("ts_rows"),
                F.sum("total_use").alias("total_use"),
            )
        )
        other_sheet_sizes = self.completeness.selectExpr(
            *RFP_KEY, "n_accounts AS status_rows", "joined_reads AS read_rows"
        )
        return self._shared(
            other_sheet_sizes.join(usage_sheet_sizes, RFP_KEY, "left").fillna(0),
            "sheet-sizes",
        )

    def decide(self, existing_reports: DataFrame | None = None) -> DataFrame:
        """Return each RFP's publishing decision, given each ``path`` in ``existing_reports`` or the input listing."""
        if existing_reports is None:
            existing_reports = self.inputs["published_reports"]
        return decisions.decide(
            self.rfps, self.profiles, existing_reports, self.settings.quarter
        )

    def report_table(self, dataset: str, rfps: DataFrame | None = None) -> DataFrame:
        """Return one of the five report tables for ``rfps``, or for all named RFPs by default."""
        if rfps is None:
            return getattr(self, dataset).filter("rfp_name IS NOT NULL")
        if dataset == "usage_by_rfp":
            # Filter by RFP before the join to avoid an extra shuffle of the largest table.
            return self._reads_of(_filter_by_rfps(self.submissions, rfps))
        if dataset in ("monthly_usage", "ts_summary"):
            # All months of an account are attributed to one RFP, so filter by account and keep the partitioning.
            attributed_accounts = _filter_by_rfps(
                get_usage_attribution(self.submissions), rfps
            )
            monthly_df = self._months.map(
                lambda df: df.join(attributed_accounts, ACCOUNT_KEY, "left_semi")
            ).rows
            return (
                monthly_df
                if dataset == "monthly_usage"
                else summaries.filter_complete_months(monthly_df)
            )
        return _filter_by_rfps(getattr(self, dataset), rfps)

    @locked_cached_property
    def _deliveries(self) -> Dealt:
        """The raw reads partitioned by account. Deduplication, monthly totals and the RFP join share this shuffle."""
        reads = usage.with_raw_account(self.raw_reads, self.profiles)
        return Grouping.of(reads, ACCOUNT_KEY).deal(reads)

    @locked_cached_property
    def _reads(self) -> Dealt:
        return self._deliveries.map(usage.first_deliveries, self.profiles)

    @locked_cached_property
    def _read_amounts(self) -> Dealt:
        return self._deliveries.map(usage.distinct_reads, self.profiles)

    @locked_cached_property
    def _months(self) -> Dealt:
        return self._read_amounts.map(
            summaries.monthly_usage, self.submissions, self.settings.date_forms
        )

    @locked_cached_property
    def _profile(self) -> Dealt:
        return self._read_amounts.map(
            summaries.calendar_profile, self.submissions, self.settings.date_forms
        )

    def _reads_of(self, submissions: DataFrame) -> DataFrame:
        return usage.join_reads_to_rfps(self.reads, submissions, self._account_sizes())

    def _account_sizes(self) -> DataFrame:
        """Estimate rows per account. Overestimates suffice to detect hot keys, so neither input is cleaned first."""
        return usage.count_rows_per_account(
            normalize_feed_accounts(self.raw_reads, self.profiles), self._submitted()
        )

    def _submitted(self) -> DataFrame:
        return normalize_submissions(self.inputs["submissions"], self.profiles)

    def _shared(self, df: DataFrame, label: str) -> DataFrame:
        return df


class StagedPricingRun(PricingRun):
    """A pricing run for jobs with several outputs. Shared tables are staged on first access, from any thread."""

    def narrowed_to(self, rfps: DataFrame, n_submissions: int) -> "StagedPricingRun":
        """Return a run that is valid for ``rfps`` (with ``n_submissions`` in total) and may skip other RFPs' reads."""
        return (
            _FilteredRun(self, rfps)
            if n_submissions <= MAX_FILTERED_SUBMISSIONS
            else self
        )

    def unstaged(self) -> PricingRun:
        """Return a lazy copy for computing one more table. It reuses the staged submissions and stages no reads."""
        run = PricingRun(self.inputs, self.settings)
        run.profiles, run.lookback, run.submissions = (
            self.profiles,
            self.lookback,
            self.submissions,
        )
        return run

    @locked_cached_property
    def _reads(self) -> Dealt:
        return self._deliveries.map(usage.first_deliveries, self.profiles).staged(
            "reads"
        )

    @locked_cached_property
    def _read_amounts(self) -> Dealt:
        return self._reads

    @locked_cached_property
    def _months(self) -> Dealt:
        monthly_usage = self._reads.map(
            summaries.monthly_usage, self.submissions, self.settings.date_forms
        )
        return monthly_usage.staged("monthly-usage")

    @locked_cached_property
    def _profile(self) -> Dealt:
        return self._months.map(summaries.pool_years)

    def _reads_of(self, submissions: DataFrame) -> DataFrame:
        joined_df = usage.join_reads_to_rfps(
            self._reads.ordinary, submissions, self.accounts, join_salting_only_hot_keys
        )
        if self._reads.large is None:
            return joined_df
        _, large_account_submissions = self._reads.grouping.split(submissions)
        return joined_df.unionByName(
            usage.join_reads_to_rfps(
                self._reads.large,
                large_account_submissions,
                self.accounts,
                join_spread_rows,
            )
        )

    def _shared(self, df: DataFrame, label: str) -> DataFrame:
        return stage(df, label)


class _FilteredRun(StagedPricingRun):
    """A run that filters reads to the accounts of the given RFPs right after the scan, before any shuffle.

    All submissions are kept, because those under other RFPs still multiply an account's usage or affect
    its attribution. Accounts are matched by hash; a collision only retains a few extra reads.
    """

    def __init__(self, full_run: StagedPricingRun, rfps: DataFrame):
        super().__init__(full_run.inputs, full_run.settings)
        self._whole = full_run
        self.profiles = full_run.profiles
        self.lookback = full_run.lookback
        self.submissions = full_run.submissions
        self.accounts = full_run.accounts

        account_hashes = _filter_by_rfps(full_run.submissions, rfps).select(
            F.xxhash64(*ACCOUNT_KEY).alias("wanted")
        )
        join_condition = F.xxhash64(
            "utility", account_key("account", "acct_len")
        ) == F.col("wanted")
        reads = with_profile(full_run.raw_reads, self.profiles, "acct_len")
        self.raw_reads = reads.join(
            F.broadcast(account_hashes), join_condition, "left_semi"
        ).drop("acct_len")

    @locked_cached_property
    def month_numbers(self) -> DataFrame:
        all_reads = usage.keyed_reads(self._whole.raw_reads, self.profiles)
        return summaries.compute_month_numbers_from_reads(
            all_reads, self.submissions, self.settings.date_forms
        )


def _filter_by_rfps(df: DataFrame, rfps: DataFrame) -> DataFrame:
    return join_skewed(df, rfps.select(*RFP_KEY), RFP_KEY, "left_semi")
