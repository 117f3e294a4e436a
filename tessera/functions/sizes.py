"""Parsing of app file sizes such as '512k', '15M', '1,5M' or '1,1G' into kilobytes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_PATTERN = r"^(\d+)(,(\d+))?([kKmMgG]?)$"


def parse_size_kb(text: Column) -> Column:
    """Kilobytes from a number with an optional decimal comma and an optional k, M or G suffix.

    No suffix and k/K mean kB, m/M mean 1,000 kB, g/G mean 1,000,000 kB; case does not matter.
    Other text (such as 'Variiert') and null give null.
    """
    t = F.trim(text)
    ok = t.rlike(_PATTERN)
    whole = F.regexp_extract(t, _PATTERN, 1)
    frac = F.regexp_extract(t, _PATTERN, 3)
    suffix = F.lower(F.regexp_extract(t, _PATTERN, 4))
    number = F.when(frac == "", whole).otherwise(F.concat(whole, F.lit("."), frac)).try_cast("double")
    factor = F.when(suffix == "m", F.lit(1000.0)).when(suffix == "g", F.lit(1000000.0)).otherwise(F.lit(1.0))
    return F.when(ok, number * factor)
