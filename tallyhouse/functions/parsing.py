"""Parse bronze strings into typed values.

Each parser returns null for invalid input. Spark's built-in casts are too permissive (they accept
``NaN``, ``1d`` and dates without a time), so values are validated against a regex before casting.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_INTEGER_PATTERN = r"\A *+[+-]?\d++ *\z"
_NUMBER_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"
# Fast path: nearly every amount has this format, which is cheaper to match and cannot overflow.
_PLAIN_NUMBER_PATTERN = r"\A\d{1,15}+\.?+\d?+\d?+\z"


def parse_time(column: str) -> Column:
    """Parse a valid timestamp in exactly ``yyyy-MM-dd HH:mm:ss`` format as ``timestamp_ntz``."""
    return _cast_if(column, "timestamp_ntz", f"{column} RLIKE r'{_TIMESTAMP_PATTERN}'")


def parse_whole_number(column: str) -> Column:
    """Parse a 64-bit integer with an optional sign, ignoring surrounding spaces."""
    return _cast_if(column, "bigint", f"{column} RLIKE r'{_INTEGER_PATTERN}'")


def parse_number(column: str) -> Column:
    """Parse a finite double with optional sign, point and exponent, ignoring surrounding spaces."""
    is_finite = f"abs(try_cast({column} AS double)) < double('infinity')"
    is_valid = f"{column} RLIKE r'{_PLAIN_NUMBER_PATTERN}' OR ({column} RLIKE r'{_NUMBER_PATTERN}' AND {is_finite})"
    return _cast_if(column, "double", is_valid)


def _cast_if(column: str, data_type: str, condition: str) -> Column:
    return expr(f"CASE WHEN {condition} THEN try_cast({column} AS {data_type}) END")
