"""Text repair expressions: whitespace, digit scraping, delimited lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex with UNICODE_CHARACTER_CLASS, so \s also covers no-break spaces.
_UNICODE_SPACE_RUN = r"(?U)\s+"
_UNICODE_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_whitespace(c) -> Column:
    """Collapse every run of Unicode whitespace to one space and trim the ends.

    Null stays null; a value that is only whitespace becomes the empty string.
    """
    return F.trim(F.regexp_replace(_col(c), _UNICODE_SPACE_RUN, " "))


def strip_unicode(c) -> Column:
    """Remove leading and trailing Unicode whitespace, keeping inner spacing."""
    return F.regexp_replace(_col(c), _UNICODE_EDGE_SPACE, "")


def scrape_number_text(c) -> Column:
    """Keep only digits, '.', '+' and '-' of a text value."""
    return F.regexp_replace(_col(c), r"[^0-9.+\-]", "")


def coerce_numeric(c) -> Column:
    """Parse a number out of free text by deleting every other character.

    '€1,200' gives 1200, '€1.25m' gives 1.25, '1-2', '1.2.3' and '' give null.
    Scale letters are lost on purpose: the rule only scrapes digits.
    """
    return scrape_number_text(c).try_cast("double")


def fee_in_euros(c) -> Column:
    """A fee text stated in euros with its scale letter applied.

    '€1.25m' gives 1250000, '€350k' 350000, '€1,200' 1200, 'loan fee:€300k' 300000 and
    'free transfer' 0.  Text that names no amount ('?', '-', 'loan transfer',
    'End of loan') and null give null.
    """
    text = _col(c)
    amount = r"€\s*([0-9]+(?:,[0-9]{3})*(?:\.[0-9]+)?)\s*((?i:bn|m|k)?)"
    number = F.replace(F.regexp_extract(text, amount, 1), F.lit(","), F.lit(""))
    scale = F.lower(F.regexp_extract(text, amount, 2))
    factor = (F.when(scale == "bn", 1e9).when(scale == "m", 1e6).when(scale == "k", 1e3)
              .otherwise(1.0))
    return (F.when(number != "", number.cast("double") * factor)
            .when(F.lower(F.trim(text)) == "free transfer", F.lit(0.0)))


def split_distinct(c, sep: str = "  ") -> Column:
    """Split a delimited text into a sorted list of distinct, trimmed, non-empty items.

    The default delimiter is two spaces, so single spaces inside a name survive.
    """
    parts = F.split(_col(c), sep, -1)
    trimmed = F.transform(parts, strip_unicode)
    kept = F.filter(trimmed, lambda x: x != F.lit(""))
    return F.array_sort(F.array_distinct(kept))


def unordered_pair(a, b, sep: str = " | ") -> tuple[Column, Column, Column]:
    """Order two values by code point and label the pair ``low | high``."""
    lo = F.least(_col(a), _col(b))
    hi = F.greatest(_col(a), _col(b))
    return lo, hi, F.concat_ws(sep, lo, hi)
