"""Link RFPs through shared accounts, so that one customer's load is not priced as several deals.

A placeholder account such as "pending" can appear in a large share of all RFPs. These jobs avoid a
quadratic self-join on such hot keys, and all of them return exact results.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterloom.keys import ACCOUNT_KEY, RFP_KEY
from meterloom.toolkit.graphs import connected_components, resolve_roots
from meterloom.toolkit.joins import hot_keys, join_skewed, salted_join
from meterloom.toolkit.ordering import forward_fill, last_by
from meterloom.toolkit.staging import stage

# An account that appears in more RFPs than this is "common" and is excluded from the pairwise self-join.
COMMON_ACCOUNT_RFPS = 32
# Number of an RFP's most frequent accounts to match by subset enumeration, which yields 2 ** n subsets.
SUBSET_ACCOUNTS = 10

_PAIRED_ROWS_PER_SALT = 200
_RFP_ID = ["utility", "rfp"]


class RfpLinks:
    """Model the named RFPs in cleaned submissions as account sets. An RFP's internal ID is its first row number."""

    def __init__(self, submissions: DataFrame):
        named = submissions.filter("rfp_name IS NOT NULL")
        self._members = stage(
            named.groupBy(*RFP_KEY, "account").agg(F.min("row_no").alias("row_no")),
            "rfp-accounts",
        )

    def overlap_groups(self) -> DataFrame:
        """Return each RFP's connected component in the shared-account graph, and the component's size."""
        hubs = self._members.groupBy(*ACCOUNT_KEY).agg(F.min("rfp_name").alias("other"))
        hub_edges = join_skewed(self._members, hubs, ACCOUNT_KEY).withColumnRenamed(
            "rfp_name", "node"
        )
        edges = stage(
            hub_edges.groupBy("utility", "node", "other").count(), "rfp-links"
        )
        # Count each account only once, under its hub RFP.
        rfps = edges.groupBy("utility", "node").agg(
            F.expr("sum(IF(node = other, count, 0)) AS accounts")
        )
        grouped = rfps.join(
            connected_components(edges, ["utility"]), ["utility", "node"], "left"
        ).selectExpr(
            "utility",
            "node AS rfp_name",
            "coalesce(root, node) AS group_rfp",
            "accounts",
        )
        group_sizes = grouped.groupBy("utility", "group_rfp").agg(
            F.count("*").alias("group_rfps"), F.sum("accounts").alias("group_accounts")
        )
        return join_skewed(grouped, group_sizes, ["utility", "group_rfp"]).select(
            *RFP_KEY, *group_sizes.columns[1:]
        )

    def similar_pairs(self, min_jaccard: float = 0.5) -> DataFrame:
        """Return all pairs of RFPs whose account sets have at least the given Jaccard similarity.

        Candidates come from prefix filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate
        Detection", 2008). With accounts sorted by ascending frequency, a pair is found through its first
        shared account, and an account qualifies only if enough accounts remain after it.
        """
        threshold = min_jaccard - 1e-9
        frequency_window = Window.partitionBy(*_RFP_ID).orderBy(F.desc("n_rfps"))
        tiers = self._shared.groupBy(*_RFP_ID, "n_rfps").count()
        tiers = tiers.select(
            *_RFP_ID, "n_rfps", F.sum("count").over(frequency_window).alias("remaining")
        )
        ranked = join_skewed(self._shared, tiers, [*_RFP_ID, "n_rfps"])

        def select_prefix(side: str, min_overlap: float) -> DataFrame:
            prefix = ranked.filter(F.col("remaining") >= min_overlap * F.col("size"))
            rfp = F.struct("size", "rfp", "rfp_name").alias(side)
            return prefix.select(
                *ACCOUNT_KEY, rfp, F.col("remaining").alias(f"{side}_remaining")
            )

        small = select_prefix("small", 2 * threshold / (1 + threshold))
        large = select_prefix("large", threshold)
        size_sum = F.col("small.size") + F.col("large.size")
        candidates = (
            _salted_join_by_account(large, small, "large")
            .filter("small < large")
            .filter(
                F.least("small_remaining", "large_remaining")
                >= threshold / (1 + threshold) * size_sum
            )
            .select("utility", "small", "large")
            .distinct()
        )
        accounts = self._shared.select(*_RFP_ID, "account")
        in_small = join_skewed(
            candidates.withColumn("rfp", F.col("small.rfp")), accounts, _RFP_ID
        )
        in_both = join_skewed(
            in_small.withColumn("rfp", F.col("large.rfp")),
            accounts,
            accounts.columns,
            "left_semi",
        )
        pairs = (
            in_both.groupBy("utility", "small", "large")
            .count()
            .select(
                "utility",
                F.least("small.rfp_name", "large.rfp_name").alias("rfp_a"),
                F.greatest("small.rfp_name", "large.rfp_name").alias("rfp_b"),
                F.col("count").alias("shared_accounts"),
                (F.col("count") / (size_sum - F.col("count"))).alias("jaccard"),
            )
        )
        return pairs.filter(F.col("jaccard") >= min_jaccard)

    def rebid_lineage(
        self, max_rare_rfps: int = COMMON_ACCOUNT_RFPS, head_size: int = SUBSET_ACCOUNTS
    ) -> DataFrame:
        """Return each RFP's parent, root and depth.

        The parent is the earlier RFP with the most shared accounts, with ties broken by the latest RFP.
        Accounts that appear in up to ``max_rare_rfps`` RFPs produce a bounded number of pairs per row, and up to
        ``head_size`` more frequent accounts per RFP produce a bounded number of rows. The cost can be
        superlinear only beyond those limits.
        """
        rare = self._shared.filter(F.col("n_rfps") <= max_rare_rfps).select(
            *ACCOUNT_KEY, "rfp"
        )
        common = self._shared.filter(F.col("n_rfps") > max_rare_rfps).select(
            *ACCOUNT_KEY, "rfp", "n_rfps"
        )
        candidates = (
            rare.join(rare.withColumnRenamed("rfp", "parent"), ACCOUNT_KEY)
            .filter("parent < rfp")
            .groupBy(*_RFP_ID, "parent")
            .agg(F.count("*").alias("shared"))
        )
        if not common.isEmpty():
            candidates = _with_common_accounts(candidates, common, head_size)

        parents = last_by(candidates, _RFP_ID, ["shared", "parent"])
        forest = self._rfps.join(parents, _RFP_ID, "left").withColumnRenamed(
            "rfp", "node"
        )
        lineage = resolve_roots(forest, ["utility"])
        for role in ("parent", "root"):
            names = self._rfps.selectExpr(
                "utility", f"rfp AS {role}", f"rfp_name AS {role}_rfp"
            )
            lineage = join_skewed(lineage, names, ["utility", role], "left")
        return lineage.selectExpr(
            *RFP_KEY,
            "parent_rfp",
            "coalesce(shared, 0) AS shared_accounts",
            "root_rfp",
            "depth",
        )

    @cached_property
    def _rfps(self) -> DataFrame:
        return self._members.groupBy(*RFP_KEY).agg(
            F.min("row_no").alias("rfp"), F.count("*").alias("size")
        )

    @cached_property
    def _shared(self) -> DataFrame:
        """Memberships of accounts that appear in more than one RFP, a small fraction of the total."""
        accounts = (
            self._members.groupBy(*ACCOUNT_KEY)
            .agg(F.count("*").alias("n_rfps"))
            .filter("n_rfps > 1")
        )
        memberships = join_skewed(self._members.drop("row_no"), accounts, ACCOUNT_KEY)
        return stage(join_skewed(memberships, self._rfps, RFP_KEY), "shared-accounts")


def _with_common_accounts(
    pairs: DataFrame, common: DataFrame, head_size: int
) -> DataFrame:
    """Add common accounts to the counts in ``pairs``, and add candidate parents that share only such accounts.

    A ``timeline`` is an ordered list of RFPs that all contain a given account set. Only the closest preceding
    RFP can be the best match for that set, so each RFP looks up one candidate per timeline instead of joining
    to every member. There is one timeline per subset of an RFP's ``head`` (its most frequent accounts) and one
    per ``kind`` (a group of RFPs with identical common accounts).
    """
    kinds = _group_by_common_accounts(common, head_size)
    other_kinds = kinds.selectExpr(
        "utility", "rfp AS parent", "kind AS other_kind", "head AS other_head"
    )
    overlaps = _count_overlaps_beyond_heads(
        join_skewed(common, kinds.filter("rfp = kind"), _RFP_ID)
    )

    with_kinds = join_skewed(
        join_skewed(pairs, kinds, _RFP_ID, "left"),
        other_kinds,
        ["utility", "parent"],
        "left",
    )
    updated_pairs = join_skewed(
        with_kinds, overlaps, ["utility", "kind", "other_kind"], "left"
    ).select(
        *_RFP_ID,
        "parent",
        (
            F.col("shared") + F.coalesce("overlap", _count_head_overlap(), F.lit(0))
        ).alias("shared"),
    )

    subset_sql = "filter(head, (account, i) -> getbit(bits, i) = 1)"
    all_subsets_sql = (
        f"transform(sequence(1, shiftleft(1, size(head)) - 1), bits -> {subset_sql})"
    )
    by_subset = kinds.withColumn(
        "subset", F.explode(F.expr(all_subsets_sql))
    ).selectExpr(
        "utility",
        "md5(to_json(subset)) AS timeline",
        "rfp",
        "rfp AS parent",
        "bigint(size(subset)) AS shared",
    )
    # A kind's timeline provides a full match for every RFP except the kind's first, so that RFP also
    # looks up the timelines of the earlier kinds that it overlaps.
    by_kind = kinds.selectExpr("utility", "string(kind)", "rfp", "rfp", "n_common")
    supersets = join_skewed(
        other_kinds, overlaps.filter("contained"), ["utility", "other_kind"]
    ).selectExpr("utility", "string(kind)", "parent", "parent", "bigint(NULL)")
    lookups = overlaps.filter("other_kind < kind").selectExpr(
        "utility", "string(other_kind)", "kind", "bigint(NULL)", "overlap"
    )
    events = (
        by_subset.union(by_kind)
        .union(supersets)
        .union(lookups)
        .groupBy("utility", "timeline", "rfp")
    )
    timelines = stage(
        events.agg(F.max("parent").alias("parent"), F.max("shared").alias("shared")),
        "timelines",
    )
    matches = forward_fill(
        timelines, ["utility", "timeline"], "rfp", ["parent"], keep_own=False
    ).dropna()
    return updated_pairs.unionByName(matches.drop("timeline"))


def _group_by_common_accounts(common: DataFrame, head_size: int) -> DataFrame:
    """Return each RFP's ``n_common`` count, ``head`` and ``kind`` (the first RFP with the same common accounts)."""
    fingerprint = F.struct(
        *[F.bit_xor(F.xxhash64(F.lit(seed), "account")) for seed in (1, 2)]
    )
    sets = common.groupBy(*_RFP_ID).agg(
        F.count("*").alias("n_common"), fingerprint.alias("fingerprint")
    )
    set_key = ["utility", "n_common", "fingerprint"]
    first_rfps = sets.groupBy(*set_key).agg(F.min("rfp").alias("kind"))
    rank = F.row_number().over(
        Window.partitionBy(*_RFP_ID).orderBy(F.desc("n_rfps"), "account")
    )
    most_frequent = common.withColumn("place", rank).filter(F.col("place") <= head_size)
    heads = most_frequent.groupBy(*_RFP_ID).agg(
        F.sort_array(F.collect_list("account")).alias("head")
    )
    return stage(
        join_skewed(sets.join(heads, _RFP_ID), first_rfps, set_key).drop("fingerprint"),
        "rfp-kinds",
    )


def _count_overlaps_beyond_heads(accounts: DataFrame) -> DataFrame:
    """Compute the total ``overlap`` for each pair of kinds that share an account missing from at least one head."""
    others = accounts.selectExpr(*ACCOUNT_KEY, "struct(kind, n_common, head) AS other")
    non_head = others.filter(
        "NOT array_contains(other.head, account)"
    ).withColumnRenamed("other", "own")
    pairs = _salted_join_by_account(non_head, others, "own")
    reversed_pairs = pairs.filter("array_contains(other.head, account)").selectExpr(
        *ACCOUNT_KEY, "other", "own"
    )
    return stage(
        pairs.union(reversed_pairs)
        .groupBy("utility", "own", "other")
        .count()
        .selectExpr(
            "utility",
            "own.*",
            "other.kind AS other_kind",
            "other.head AS other_head",
            "count",
        )
        .withColumn("overlap", F.col("count") + _count_head_overlap())
        .selectExpr(
            "utility",
            "kind",
            "other_kind",
            "overlap",
            "overlap = n_common AS contained",
        ),
        "kind-overlaps",
    )


def _count_head_overlap() -> Column:
    return F.array_size(F.array_intersect("head", "other_head"))


def _salted_join_by_account(
    left: DataFrame, right: DataFrame, salt_column: str
) -> DataFrame:
    """Join on the account key. The join fans out, so keys are salted at a low input row count."""
    hot_accounts = hot_keys(
        left.groupBy(*ACCOUNT_KEY).count(),
        ACCOUNT_KEY,
        "count",
        rows_per_salt=_PAIRED_ROWS_PER_SALT,
    )
    return salted_join(left, right, ACCOUNT_KEY, hot_accounts, [salt_column])
