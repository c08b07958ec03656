"""General-purpose column expression helpers."""

import operator
import re
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing an existing Column through unchanged."""
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return F.col(_quote_identifier(name))


def escape_string(text: str) -> str:
    """Escape text for use in a Spark SQL string literal or a format string."""
    return re.sub(r"""['"\\{}$]""", lambda match: f"\\u{ord(match[0]):04x}", text)


def is_in_values(name: str, values: Iterable[str]) -> Column:
    """Build an ``IN`` predicate for a long list, avoiding the per-value JVM calls of ``isin``."""
    in_list = ", ".join(f"'{escape_string(value)}'" for value in sorted(set(values)))
    return (
        F.expr(f"{_quote_identifier(name)} IN ({in_list})") if in_list else F.lit(False)
    )


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions)


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns, or 0 if there are none."""
    return reduce(operator.add, columns, F.lit(0))


def fill_null(value: ColumnOrName, default) -> Column:
    """Replace nulls with a constant default."""
    return F.coalesce(value, F.lit(default))


def is_finite(value: ColumnOrName) -> Column:
    """Return true if the value is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def recode(value: ColumnOrName, labels: Mapping[str, str]) -> Column:
    """Map codes to labels, leaving unmapped values and nulls unchanged."""
    lookup = F.map_from_arrays(F.lit(list(labels)), F.lit(list(labels.values())))
    return F.coalesce(F.try_element_at(lookup, as_column(value)), value)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
