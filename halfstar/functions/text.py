"""Column expressions that split delimited text and parse numbers without raising on malformed input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number formats accepted in raw input lines. Spark's casts alone would also accept "NaN", "1e3" or "4d".
ID_PATTERN = r"[+-]?[0-9]+"
TS_PATTERN = r"[+-]?[0-9]{1,10}"
RATING_PATTERN = r"[+-]?[0-9]+(?:\.[0-9]+)?"


def split_fixed(text: Column, separator: str, n_fields: int) -> Column:
    """Split text into exactly ``n_fields`` fields. The last holds any remainder; missing fields are empty strings."""
    padding = F.array_repeat(F.lit(""), n_fields)
    return F.slice(F.concat(F.split(text, separator, n_fields), padding), 1, n_fields)


def parse_number(
    text: Column, number_format: str, data_type: str, padding: str = " "
) -> Column:
    """Parse a number, ignoring padding. Return null if it does not match the format or fit the data type."""
    pattern = rf"\A[{padding}]*+({number_format})[{padding}]*+\z"
    return F.regexp_extract(text, pattern, 1).try_cast(data_type)
