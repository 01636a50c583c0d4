"""Column expressions that use only Spark built-in functions and run entirely in the JVM."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnLike = Column | str


def as_column(column: ColumnLike) -> Column:
    """Convert a column name to a ``Column``, or return a ``Column`` unchanged."""
    return col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Backtick-quote a column name so that SQL and ``col`` treat it literally, including dots and spaces."""
    return "`" + name.replace("`", "``") + "`"
