"""Object sizes in megabytes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def size_mb(size_bytes: Column) -> Column:
    """Bytes / 1,000,000 rounded to 3 decimals, exact halves to even, in exact decimal."""
    return F.bround(size_bytes.cast("decimal(20,0)") / F.lit(1000000), 3).cast("double")


def utf8_bytes(text: Column) -> Column:
    """UTF-8 byte length of a string."""
    return F.octet_length(text)
