"""vintagelake: a Spark-native warehouse for revised economic time series.

The package loads landed HTTP responses of a time-series service into an
append-only audit table and a revision-aware fact table, keeps a series
dimension and a run ledger, and computes the analytics built on them
(latest values, rolling means, year-over-year changes, the yield curve,
recession signals, factor scores and the macro regime), data-quality checks
and audit reports.  Every operator is a function from DataFrames to a
DataFrame, expressed with Spark's built-in operators so that Catalyst plans
the work and it scales with the number of series and runs.
"""

__all__ = ["schemas", "session"]
