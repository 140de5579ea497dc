"""DataFrame -> DataFrame operators shared by the data-set jobs."""

from stratum.operators import dedupe, merge, stats, validate

__all__ = ["dedupe", "merge", "stats", "validate"]
