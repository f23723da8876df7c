"""Data-pull stamps and Indonesian month names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stamp written in the first cell of a status sheet, e.g. 'Data Tanggal : 2025-03-05 14:07:59'.
STAMP_PATTERN = r"(\d{4})-(\d{2})-(\d{2})\s+(\d{2}):(\d{2}):(\d{2})"
BANNER_PATTERN = r"Data Tanggal\s*:"

# Month names 1..12 in Indonesian, as printed on the reports.
MONTH_NAMES = (
    "JANUARI", "FEBRUARI", "MARET", "APRIL", "MEI", "JUNI",
    "JULI", "AGUSTUS", "SEPTEMBER", "OKTOBER", "NOVEMBER", "DESEMBER",
)

# Values used when no stamp is found: year, month name, day, hour, minute.
DEFAULT_STAMP = (2025, "UNKNOWN", 1, 0, 0)


def month_name(month) -> Column:
    """1..12 to the Indonesian month name; anything else to 'UNKNOWN'."""
    m = F.col(month) if isinstance(month, str) else month
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    return F.coalesce(F.when((m >= 1) & (m <= 12), F.get(names, m - 1)), F.lit("UNKNOWN"))


def stamp_parts(text) -> dict[str, Column]:
    """Split the first stamp found in the text into tahun, bulan, tanggal, jam, menit.

    There is no calendar check, so '2025-13-40 25:61:00' gives 2025, UNKNOWN, 40, 25, 61.
    Null text or text without a stamp gives the default values.
    """
    t = F.col(text) if isinstance(text, str) else text
    matched = F.coalesce(t.rlike(STAMP_PATTERN), F.lit(False))

    def group(i):
        return F.regexp_extract(t, STAMP_PATTERN, i).try_cast("int")

    year, month_label, day, hour, minute = DEFAULT_STAMP
    return {
        "tahun": F.when(matched, group(1)).otherwise(F.lit(year)),
        "bulan": F.when(matched, month_name(group(2))).otherwise(F.lit(month_label)),
        "tanggal": F.when(matched, group(3)).otherwise(F.lit(day)),
        "jam": F.when(matched, group(4)).otherwise(F.lit(hour)),
        "menit": F.when(matched, group(5)).otherwise(F.lit(minute)),
    }
