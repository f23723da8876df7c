"""Number-to-text formatting that matches Python's fixed-point output.

`format_number` rounds the exact binary value half to even, as Python's '%.2f' does, but it
adds thousands separators and prints infinity as a symbol; these helpers undo both.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fixed(c, decimals: int) -> Column:
    """Fixed-point text with no grouping; 'inf', '-inf' and 'nan' as Python prints them."""
    x = _col(c)
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(x), F.lit("nan"))
        .when(x == float("inf"), F.lit("inf"))
        .when(x == float("-inf"), F.lit("-inf"))
        .otherwise(F.regexp_replace(F.format_number(x, decimals), ",", ""))
    )


def percent_text(c, decimals: int = 2) -> Column:
    """Rate as text with a '%' sign, e.g. '3.12%'; null prints as 'nan%'."""
    return F.concat(F.coalesce(fixed(c, decimals), F.lit("nan")), F.lit("%"))


def truncated(c) -> Column:
    """Truncate toward zero to a whole number (bigint); non-finite values give null."""
    return _col(c).try_cast("long")


def grouped_int(c) -> Column:
    """Truncated integer with comma grouping, e.g. '1,234'."""
    return F.format_number(truncated(c), 0)


def count_of(stunted, weighed) -> Column:
    """'<S> dari <D> balita' with both counts truncated."""
    return F.concat(
        truncated(stunted).cast("string"), F.lit(" dari "),
        truncated(weighed).cast("string"), F.lit(" balita"),
    )
