"""Array helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pad_right(values: Column, width: int, fill, cut: bool = True) -> Column:
    """The last ``width`` elements of ``values``, right-padded with ``fill``.

    With ``cut=False`` an array of more than ``width`` elements is an error.
    """
    padded = F.slice(F.concat(values, F.array_repeat(F.lit(fill), F.lit(width))), 1, width)
    if cut:
        longer = F.slice(values, F.greatest(F.size(values) - width + 1, F.lit(1)), width)
    else:
        longer = F.raise_error(F.concat(F.lit(f"more than {width} values: "), F.size(values).cast("string")))
    return F.when(F.size(values) > width, longer).otherwise(padded)


def l2_normalize(values: Column) -> Column:
    """An array divided by its Euclidean norm; a zero vector stays zero."""
    # The sum is handed to the last step, as a column used inside transform is computed again for every element.
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x * x, lambda total: F.when(total == 0, values).otherwise(
        F.transform(values, lambda x: x / F.sqrt(total))))
