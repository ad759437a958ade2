"""Readers and decoders for the landed inputs.

- ``tables``     typed, column-checked reads of stored tables
- ``price_csv``  landed CSV release files of quotes, with header checks and quarantine
- ``weather``    landed daily-weather service responses
- ``cpi``        landed annual consumer-price-index service responses
"""

from harvestline.sources.cpi import cpi_by_year, decode_cpi_json
from harvestline.sources.price_csv import (
    quarantined_lines,
    read_release_files,
    release_file_audit,
    scan_prices_csv,
)
from harvestline.sources.tables import (
    MissingColumnsError,
    conform_prices,
    read_market_prices,
    read_table,
    register_views,
    table_path,
)
from harvestline.sources.weather import decode_weather_json, weather_daily

__all__ = [
    "cpi_by_year", "decode_cpi_json",
    "quarantined_lines", "read_release_files", "release_file_audit", "scan_prices_csv",
    "MissingColumnsError", "conform_prices", "read_market_prices", "read_table", "register_views", "table_path",
    "decode_weather_json", "weather_daily",
]
