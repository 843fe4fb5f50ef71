"""gridspike: Spark-native analytics for interval electricity price series.

The package turns landed price lines and hourly temperature replies into stored
tables, derives calendar, lag and rolling features per series, reports price
patterns, and trains and applies gradient-boosted price-spike classifiers.
Everything is a DataFrame -> DataFrame function, so the same code runs on a
laptop and on a cluster reading years of history for thousands of series.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "models"]
