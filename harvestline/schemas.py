"""Declared schemas of the inputs and the derived tables.

Inputs are checked against these on read, so schema drift in a landed
file fails loudly instead of silently binding columns by position.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 16 columns of a raw price quote, in file order.
PRICE_COLUMNS = [
    "date", "admin1", "admin2", "market", "market_id", "latitude", "longitude",
    "category", "commodity", "commodity_id", "unit", "priceflag", "pricetype",
    "currency", "price", "usdprice",
]

PRICES_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("admin1", T.StringType()),
    T.StructField("admin2", T.StringType()),
    T.StructField("market", T.StringType()),
    T.StructField("market_id", T.LongType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("category", T.StringType()),
    T.StructField("commodity", T.StringType()),
    T.StructField("commodity_id", T.LongType()),
    T.StructField("unit", T.StringType()),
    T.StructField("priceflag", T.StringType()),
    T.StructField("pricetype", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("usdprice", T.DoubleType()),
])

PRICE_FEED_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

WEATHER_RESPONSES_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

CPI_RESPONSES_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("date_range", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

MART_COLUMNS = [
    "region", "commodity", "month", "avg_price",
    "rainfall_mm", "avg_temp_c", "cpi", "real_price",
]

SERIES_KEYS = ["region", "commodity"]
MART_KEYS = ["region", "commodity", "month"]

# The three per-series model features, in coefficient order.
SERIES_FEATURES = ["prev_month_price", "rolling_3mo_avg", "month_num"]
# The pooled model adds rainfall as its third feature.
POOLED_FEATURES = ["prev_month_price", "rolling_3mo_avg", "rainfall_mm", "month_num"]
