"""Text clean-up of landed identifiers and numbers."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Printable ASCII text is unchanged by Unicode NFKC normalisation.
_NON_ASCII = r"[^\x00-\x7F]"


@F.pandas_udf(T.StringType())
def _nfkc(s: pd.Series) -> pd.Series:
    return s.map(lambda v: unicodedata.normalize("NFKC", v) if isinstance(v, str) else v)


def nfkc(c: Column) -> Column:
    """Unicode NFKC normal form.

    Spark has no built-in normaliser, so an Arrow-batched pandas UDF does it;
    it is handed only the values that contain non-ASCII characters (others
    arrive as NULL and cost nothing), since ASCII text is already normal.
    """
    needs = c.rlike(_NON_ASCII)
    return F.when(needs, _nfkc(F.when(needs, c))).otherwise(c)


def conform_ward(raw: Column) -> Column:
    """Trim, NFKC-normalise and spell a ward name as ``Ward_<Rest>``.

    A name starting with ``ward`` and ``_`` or a space, in any case, becomes
    ``Ward_`` plus the rest with its first letter upper-case and the others
    lower-case (``ward central`` -> ``Ward_Central``); other names are kept.
    """
    w = nfkc(F.trim(raw))
    rest = F.substr(w, F.lit(6))
    fixed = F.concat(F.lit("Ward_"), F.upper(F.substring(rest, 1, 1)), F.lower(F.substr(rest, F.lit(2))))
    return F.when(F.lower(F.substring(w, 1, 5)).isin("ward_", "ward "), fixed).otherwise(w)


# A plain decimal number, optionally signed, with an optional exponent.
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_number(raw: Column) -> Column:
    """A landed number read with a decimal comma taken as a point; NULL when it is not one.

    Only plain decimal text is accepted (no ``NaN``, ``inf``, hex or type
    suffixes), so garbage never parses by accident.  Infinite results are NULL.
    """
    t = F.regexp_replace(F.trim(raw), ",", ".")
    v = F.when(t.rlike(_NUMBER), t.try_cast("double"))
    return F.when(~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))), v)


def parse_date(raw: Column) -> Column:
    """``yyyy-mm-dd`` or ``dd/mm/yyyy`` to a date; NULL unless it is a real calendar date."""
    t = F.trim(raw)
    iso = F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, "yyyy-MM-dd"))
    dmy = F.when(t.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(t, "dd/MM/yyyy"))
    return F.coalesce(iso, dmy)


def parse_hour(raw: Column) -> Column:
    """An hour 0 to 23 written as an integer (leading zeros, a trailing ``.0`` allowed); else NULL."""
    t = F.trim(raw)
    digits = F.regexp_extract(t, r"^0*([0-9]{1,2})(\.0)?$", 1)
    h = F.when(digits != "", digits.cast("bigint"))
    return F.when(h.between(0, 23), h)


def blank_to_null(c: Column) -> Column:
    t = F.trim(c)
    return F.when(t != "", t)
