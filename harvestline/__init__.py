"""harvestline: food-market price analytics as composable Spark DataFrame jobs.

The package turns raw market quotes, landed weather-service responses and landed
consumer-price-index responses into a region x commodity x month fact table
("the mart"), audits data quality, measures trend and volatility, backtests
linear price models against naive persistence and forecasts every series
three months ahead.

Every operator is a plain ``DataFrame -> DataFrame`` function, so pipelines
chain with ``DataFrame.transform`` and stay lazy until a sink or action runs.

Sub-packages:

- ``harvestline.sources``   readers and decoders for landed inputs
- ``harvestline.functions`` column expressions shared by the operators
- ``harvestline.operators`` audits, cleaning, mart, analysis and models
- ``harvestline.plans``     end-to-end jobs over a folder of input tables
- ``harvestline.streaming`` Structured Streaming ingestion jobs
"""

__version__ = "0.1.0"
