"""DataFrame operators: audits, cleaning, the mart, analysis and models.

- ``cleaning``  projections, the price-type filter and per-kg normalisation
- ``mart``      monthly aggregates and the three-source fact table
- ``quality``   data-quality audits
- ``analysis``  series windows, volatility, rankings, labels and previews
- ``ols``       batched least-squares fits from grouped moments
- ``forecast``  per-series features, backtest and recursive forecast
- ``pooled``    the pooled, weather-aware model per commodity
"""
