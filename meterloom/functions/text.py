"""Normalization of manually entered text and account numbers."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterloom.functions import ColumnOrName, as_column

# Every character with the Unicode White_Space property. Spark's trim removes only U+0020.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Punctuation replaced with spaces in RFP names, because the names are used in file names.
RFP_PUNCTUATION = "#,@/?:;"

# Account keys start with a letter so that spreadsheets never read them as numbers.
ACCOUNT_PREFIX = "E"


def strip_space(text: ColumnOrName) -> Column:
    """Trim leading and trailing whitespace, including tabs, line breaks and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def tidy_rfp_name(name: ColumnOrName) -> Column:
    """Replace each ``RFP_PUNCTUATION`` character with a space, then trim. Repeated inner spaces are preserved."""
    return strip_space(F.translate(name, RFP_PUNCTUATION, " " * len(RFP_PUNCTUATION)))


def lower_ascii(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters only, so that the result is locale-independent."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def account_key(account: ColumnOrName, width: ColumnOrName) -> Column:
    """Build the account join key: ``123`` and ``0123`` both become ``E0000000123`` at width 10.

    Zero padding goes after any leading sign, longer numbers are never truncated, and nulls are preserved.
    """
    account = as_column(account)
    padding = F.repeat(F.lit("0"), as_column(width) - F.length(account))
    first_digit_pos = F.when(account.substr(1, 1).isin("+", "-"), 2).otherwise(1)
    return F.concat(
        F.lit(ACCOUNT_PREFIX), F.overlay(account, padding, first_digit_pos, 0)
    )
