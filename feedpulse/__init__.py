"""feedpulse: product analytics for news-feed and messenger event logs on Spark.

The package turns raw feed and message logs into a daily warehouse, dashboard
KPIs, cohorts and lifecycle tables, a daily report, experiment statistics,
forecasts with backtests, and anomaly alerts in batch and streaming form.

Layout:
    sources/    declared schemas, typed scans, validity rules, sinks, data quality
    functions/  column expressions and vectorised distribution functions
    operators/  DataFrame -> DataFrame building blocks (warehouse, cohorts, stats, ...)
    plans/      jobs that read the tables under a root folder and compose operators
    streaming/  Structured Streaming jobs for slot metrics and alerts
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
