"""Key columns and sort orders shared across the library.

Every key includes the utility, so all utilities are processed independently in a single query plan.
"""

ACCOUNT_KEY = ["utility", "account"]
RFP_KEY = ["utility", "rfp_name"]
METER_KEY = [*ACCOUNT_KEY, "meter_no"]
METER_READ_KEY = [*METER_KEY, "start_date", "end_date"]

# Identifies a feed row joined to one submission sheet row for its account.
JOINED_READ_KEY = ["utility", "path", "row_no", "submission_row"]

# Calendar months are labelled by their month-end date, in a column named ``attr``.
ACCOUNT_MONTH_KEY = [*ACCOUNT_KEY, "attr"]

# Pricing runs read the automatic folder before the output folder; deduplication keeps the first row.
READING_ORDER = ["src_rank", "file_date", "path", "row_no"]

# Usage history is ordered by file delivery; deduplication keeps the last row.
DELIVERY_ORDER = ["file_date", "src_rank", "path", "row_no"]
