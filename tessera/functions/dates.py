"""Parsing of German-locale publication dates such as '15. Oktober 2013'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# German month names in calendar order; the catalogue also writes 'March' for März.
GERMAN_MONTHS = ["Januar", "Februar", "März", "April", "Mai", "Juni",
                 "Juli", "August", "September", "Oktober", "November", "Dezember"]
MONTH_ALIASES = {"March": 3}

_MONTH_NUMBERS = {name: i + 1 for i, name in enumerate(GERMAN_MONTHS)} | MONTH_ALIASES
_PATTERN = r"^(\d{1,2})\.? (" + "|".join(_MONTH_NUMBERS) + r") (\d{4})$"


def parse_german_date(text: Column) -> Column:
    """'<day>[.] <month> <yyyy>' with a German month name (exact case) to a date.

    Outer spaces are ignored. Other text, impossible days such as '31. Februar', and null give null.
    """
    t = F.trim(text)
    ok = t.rlike(_PATTERN)
    day = F.regexp_extract(t, _PATTERN, 1)
    month_name = F.regexp_extract(t, _PATTERN, 2)
    year = F.regexp_extract(t, _PATTERN, 3)
    months = F.create_map(*[x for k, v in _MONTH_NUMBERS.items() for x in (F.lit(k), F.lit(v))])
    month = F.try_element_at(months, month_name)
    iso = F.concat_ws("-", year, month.cast("string"), day)
    return F.when(ok, F.try_to_date(iso, "yyyy-M-d"))
