"""Display text of report measures.

Patterns of the report pages, by name: whole litres with thousands
separators, two decimals with separators, two decimals, two decimals with a
percent sign, and four decimals.  Rounding is half away from zero on the
exact decimal value of the measure; NULL gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display patterns: (decimal places, thousands separators, suffix).
PATTERNS = {
    "#,##0": (0, True, ""),
    "#,##0.00": (2, True, ""),
    "0.00": (2, False, ""),
    '0.00"%"': (2, False, "%"),
    "0.0000": (4, False, ""),
}


def format_measure(c: Column, pattern: str) -> Column:
    """``c`` as display text in one of :data:`PATTERNS`."""
    places, grouped, suffix = PATTERNS[pattern]
    rounded = F.round(c.cast("decimal(38,18)"), places).cast(f"decimal(38,{places})")
    text = F.format_number(rounded, places) if grouped else rounded.cast("string")
    return F.concat(text, F.lit(suffix)) if suffix else text
