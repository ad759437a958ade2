"""Unit normalisation: quotes per pack become quotes per kilogram."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A pack size is a plain decimal: digits, optionally a point and more digits.
_PLAIN_NUMBER = r"^[0-9]+(\.[0-9]+)?\z"


def unit_kilograms(unit: Column) -> Column:
    """Kilograms in one ``unit``, or NULL when the unit is not a readable weight.

    ``'KG'`` is 1. A unit that otherwise ends in ``'KG'`` (case-sensitive) has
    every ``' KG'`` removed; when the rest is a plain, non-zero decimal it is
    the pack size. Everything else (``'50KG'``, ``'50 kg'``, ``'KG '``,
    ``'0 KG'``, ``'2,5 KG'``, counts and volumes, NULL) gives NULL.

    The cast appears once, behind its pattern guard: a cast of malformed text
    costs an exception per row, so it must never run on such text.
    """
    rest = F.replace(unit, F.lit(" KG"), F.lit(""))
    size = (
        F.when(unit == F.lit("KG"), F.lit(1.0))
        .when(unit.endswith(F.lit("KG")) & rest.rlike(_PLAIN_NUMBER), rest.try_cast("double"))
    )
    return F.nullif(size, F.lit(0.0))


def per_kg_price(price: Column, unit: Column) -> Column:
    """``price`` per kilogram: the price for ``'KG'``, price / n for ``'<n> KG'``, else NULL.

    Division goes through ``try_divide`` so that no input can raise under ANSI
    mode; a unit that is not a readable weight gives NULL and the row is kept.
    """
    return F.try_divide(price, unit_kilograms(unit))
