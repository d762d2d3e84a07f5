"""Join utility profiles to rows and normalize account keys."""

from pyspark.sql import DataFrame

from meterloom.functions.text import account_key, strip_space
from meterloom.toolkit.joins import join_small


def with_profile(
    rows: DataFrame, profiles: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    """Add ``columns`` from each row's utility profile. The default inner join drops rows with no profile."""
    return join_small(rows, profiles, ["utility"], *columns, how=how)


def key_feed_accounts(rows: DataFrame, profiles: DataFrame) -> DataFrame:
    """Replace a feed's raw ``account`` value with its normalized key, without trimming it first."""
    normalized = with_profile(rows, profiles, "acct_len").withColumn(
        "account", account_key("account", "acct_len")
    )
    return normalized.drop("acct_len")


def key_typed_accounts(rows: DataFrame, profiles: DataFrame) -> DataFrame:
    """Trim a manually entered ``account`` value and replace it with its normalized key."""
    return key_feed_accounts(
        rows.withColumn("account", strip_space("account")), profiles
    )


def normalize_feed_accounts(rows: DataFrame, profiles: DataFrame) -> DataFrame:
    """Normalize account keys, dropping feed rows with a null account or an unknown utility."""
    return key_feed_accounts(rows.filter("account IS NOT NULL"), profiles)
