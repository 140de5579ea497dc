"""Column -> Column building blocks used by every job."""

from stratum.functions import bins, fields, fmt, numbers, text

__all__ = ["bins", "fields", "fmt", "numbers", "text"]
