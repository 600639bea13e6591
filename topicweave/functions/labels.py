"""Label codes stored as dirty text, read as numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from topicweave.functions.text import trim_ascii

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_NUMBER = "^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$"


def label_value(tag: Column | str) -> Column:
    """The tag read as a double after trimming ASCII white space; null when it is not a number."""
    c = trim_ascii(F.col(tag) if isinstance(tag, str) else tag)
    return F.when(c.rlike(DECIMAL_NUMBER), c.try_cast("double"))


def label_code(tag: Column | str) -> Column:
    """The numeric tag truncated toward zero as an int; null when not a number or out of range."""
    return label_value(tag).try_cast("int")
