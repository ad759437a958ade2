"""Column expressions shared by the operators.

All of them are built from ``pyspark.sql.functions`` so they run inside the
JVM under whole-stage code generation; none is a Python UDF.
"""

from harvestline.functions.numeric import deflate, pct_change, safe_ratio
from harvestline.functions.text import series_label, title_case
from harvestline.functions.units import per_kg_price, unit_kilograms

__all__ = [
    "deflate", "pct_change", "safe_ratio",
    "series_label", "title_case",
    "per_kg_price", "unit_kilograms",
]
