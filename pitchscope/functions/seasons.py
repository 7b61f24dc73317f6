"""Season rules.

A season is named by the year it ends in.  A dated event in January counts
for that year's season (the winter window); February to December count for
the next one.  A free-text label such as ``24/25`` or ``2018-19`` gives 2000
plus the second number of its leftmost ``NN/NN`` or ``NN-NN`` match.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LATEST_SEASON = 2026
# Leftmost two digits, a slash or dash, and two digits.
SEASON_LABEL_PATTERN = r"(\d{2})[/-](\d{2})"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c, formats=("yyyy-MM-dd",)) -> Column:
    """Lenient date parse: the first of the formats that parses; failure is null."""
    tries = [F.try_to_timestamp(_col(c), F.lit(f)).cast("date") for f in formats]
    return F.coalesce(*tries) if len(tries) > 1 else tries[0]


def season_from_date(c) -> Column:
    """Season of a date: the year, plus one unless the month is January."""
    d = _col(c)
    return (F.year(d) + F.when(F.month(d) == 1, 0).otherwise(1)).cast("int")


def season_from_label(c) -> Column:
    """Season year of a free-text label, or null when no ``NN/NN`` part is found.

    '24/25' gives 2025, '2018-19' gives 2019, '99/00' gives 2000, '98/99' gives
    2099 and '2018/2019' gives 2020 (the first match is ``18/20``).
    """
    return F.lit(2000) + F.regexp_extract(_col(c), SEASON_LABEL_PATTERN, 2).try_cast("int")
