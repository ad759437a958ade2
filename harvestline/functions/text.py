"""Display text for series."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LABEL_SEPARATOR = " · "

# Splits text into maximal runs of Unicode letters and runs of anything else.
_RUNS = r"(\p{L}+|\P{L}+)"


def title_case(text: Column) -> Column:
    """Upper-case the first letter of every run of letters, lower-case the rest.

    Letters are Unicode letters; every other character is kept as it is, so
    ``'UPPER WEST/NORTH'`` gives ``'Upper West/North'`` and ``'LOWER ÉBA 2B'``
    gives ``'Lower Éba 2B'``. Spark's ``initcap`` only breaks words at spaces,
    hence the run-wise rebuild. NULL stays NULL; an empty string stays empty.
    """
    runs = F.regexp_extract_all(text, F.lit(_RUNS), 1)
    cased = F.transform(
        runs,
        lambda run: F.when(
            run.rlike(r"^\p{L}"),
            F.concat(
                F.upper(run.substr(F.lit(1), F.lit(1))),
                F.lower(run.substr(F.lit(2), F.length(run))),
            ),
        ).otherwise(run),
    )
    return F.when(text.isNotNull(), F.array_join(cased, ""))


def series_label(region: Column, commodity: Column, title: bool = False) -> Column:
    """``region · commodity``; NULL when either part is NULL.

    With ``title=True`` the region is title-cased first, as on a chart axis.
    """
    left = title_case(region) if title else region
    return F.concat(left, F.lit(LABEL_SEPARATOR), commodity)
