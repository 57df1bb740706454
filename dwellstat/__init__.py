"""dwellstat: Spark jobs that clean, profile, report on and model house-sale listings.

The package turns raw, locale-formatted listing text into typed, validated and
deduplicated tables, derives model features, computes the statistics behind the
report charts and trains price regressors.  Every operator is a function over
DataFrames built from Spark's own expressions, so Catalyst plans and
distributes the work; only fitted statistics (medians, fences, model
coefficients) ever reach the Spark driver.

Subpackages:

- ``functions``: column expressions (text parsers, CSV field splitting).
- ``sources``: reading and writing tables (Parquet snapshots, CSV exports, CSV feeds).
- ``operators``: cleaning, features, quantiles, profiling, reports, sampling, models.
- ``plans``: the end-to-end jobs and the named queries built from them.
- ``streaming``: the same cleaning and counting jobs as Structured Streaming queries.
"""

from dwellstat.config import ListingConfig, DEFAULT_CONFIG

__all__ = ["ListingConfig", "DEFAULT_CONFIG"]
