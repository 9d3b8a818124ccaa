"""Data quality: business rules, mart integrity checks, feed validation and basic profiling."""
