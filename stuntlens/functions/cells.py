"""Column expressions for raw spreadsheet cells: missing markers, name cleaning, number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that a spreadsheet reader treats as missing (exact, case-sensitive match).
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None",
    "<NA>", "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# A count cell is read as a number only when its whole text is a plain decimal literal.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

# Row labels that mark headers and subtotal rows in the centre column (matched case-insensitively).
LABEL_PATTERN = "jumlah|total|puskesmas|no"

# Leading or trailing white space as str.strip() sees it: Unicode white space plus the
# information separators U+001C..U+001F.
_EDGE_SPACE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c) -> Column:
    """True when a raw cell is null or one of the missing-value markers."""
    c = _col(c)
    return c.isNull() | c.isin(*MISSING_TOKENS)


def cell_value(c) -> Column:
    """The raw cell text, or null when the cell counts as missing."""
    c = _col(c)
    return F.when(~is_missing(c), c)


def strip_name(c) -> Column:
    """Remove leading and trailing Unicode white space (tabs and no-break spaces included)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def clean_name(c) -> Column:
    """Strip and upper-case a name cell; a missing cell gives ''."""
    c = _col(c)
    return F.coalesce(F.upper(strip_name(cell_value(c))), F.lit(""))


def name_key(c) -> Column:
    """Strip and upper-case a name, keeping null as null (used to match polygons to facts)."""
    return F.upper(strip_name(_col(c)))


def join_key(centre, village) -> Column:
    """Composite key: cleaned centre, '_', cleaned village."""
    return F.concat(clean_name(centre), F.lit("_"), clean_name(village))


def is_label_row(centre) -> Column:
    """True for header, subtotal and total rows, recognised by a label in the centre cell."""
    return F.lower(_col(centre)).rlike(LABEL_PATTERN)


def is_number_text(c) -> Column:
    return _col(c).rlike(NUMBER_PATTERN)


def parse_count(c) -> Column:
    """Decimal value of a count cell; missing or unreadable text counts as 0."""
    c = _col(c)
    readable = ~is_missing(c) & is_number_text(c)
    return F.coalesce(F.when(readable, F.trim(c).try_cast("double")), F.lit(0.0))
