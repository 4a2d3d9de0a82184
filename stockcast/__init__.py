"""stockcast: intermittent-demand forecasting and safety-stock planning on Spark.

Every operator takes and returns Spark DataFrames keyed by ``series_id``, so the
same code profiles, backtests and plans stock for one series or a million.
"""

__all__ = ["config"]
