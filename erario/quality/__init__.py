"""Data quality: declarative column tests, plus freshness, key integrity, name consistency and completeness checks."""
