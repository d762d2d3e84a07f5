"""Column functions. All use built-in Spark expressions, and none raises on malformed input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column if needed, as Spark's built-in functions do."""
    return F.col(column) if isinstance(column, str) else column
