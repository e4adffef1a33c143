"""Parse the ``line`` column of raw text input into typed rows. Malformed lines are flagged, never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.ratings import is_in_rating_range
from halfstar.functions.text import (
    ID_PATTERN,
    RATING_PATTERN,
    TS_PATTERN,
    parse_number,
    split_fixed,
)
from halfstar.storage.scratch import stash

# The fields of a rating line in order, each with its pattern and data type, and the allowed padding characters.
RATING_LINE_FIELDS = {
    "user_id": (ID_PATTERN, "long"),
    "movie_id": (ID_PATTERN, "long"),
    "rating": (RATING_PATTERN, "double"),
    "ts": (TS_PATTERN, "long"),
}
PADDING = " \r"

# Field delimiter for rating and movie lines. Rating lines may use tabs instead.
SEPARATOR = "::"


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Add the four rating fields and a validation status, ``verdict``. The fields are null unless it is ``ok``.

    The error statuses are ``bad_fields`` (wrong field count), ``bad_number`` and ``bad_range``.
    """
    n_fields = len(RATING_LINE_FIELDS)
    parsed_fields = {
        name: parse_number(F.get("_fields", position), pattern, data_type, PADDING)
        for position, (name, (pattern, data_type)) in enumerate(
            RATING_LINE_FIELDS.items()
        )
    }
    status = (
        F.when(F.expr(f"NOT array_size(_fields) <=> {n_fields}"), "bad_fields")
        .when(
            F.expr(" OR ".join(f"{name} IS NULL" for name in RATING_LINE_FIELDS)),
            "bad_number",
        )
        .when(is_in_rating_range(), "ok")
        .otherwise("bad_range")
    )
    validated_fields = (
        f"IF(verdict = 'ok', {name}, NULL) AS {name}" for name in RATING_LINE_FIELDS
    )
    return (
        lines.withColumn(
            "_fields",
            F.split(
                F.replace("line", F.lit(SEPARATOR), F.lit("\t")), "\t", n_fields + 1
            ),
        )
        .withColumns(parsed_fields)
        .withColumn("verdict", status)
        .selectExpr(*lines.columns, *validated_fields, "verdict")
    )


def split_valid_rating_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse once and return the valid lines as typed rows, and the rejected lines with their ``reason``."""
    parsed_df = stash(
        parse_rating_lines(lines).withColumn(
            "line", F.expr("IF(verdict = 'ok', NULL, line)")
        )
    )
    valid_df = parsed_df.filter("verdict = 'ok'").drop("line", "verdict")
    return valid_df, parsed_df.filter("verdict <> 'ok'").selectExpr(
        *lines.columns, "verdict AS reason"
    )


def parse_movie_lines(lines: DataFrame, id_padding: str = " ") -> DataFrame:
    """Add ``movie_id`` (null unless a valid 64-bit integer) and the raw ``title`` and ``genres``."""
    return lines.withColumn(
        "_fields", split_fixed(F.expr("coalesce(line, '')"), SEPARATOR, 3)
    ).select(
        *lines.columns,
        parse_number(F.expr("_fields[0]"), ID_PATTERN, "long", id_padding).alias(
            "movie_id"
        ),
        F.expr("_fields[1] AS title"),
        F.expr("_fields[2] AS genres"),
    )


def strip_trailing_cr(lines: DataFrame) -> DataFrame:
    """Strip the trailing carriage return left when a CRLF file is split on line feeds."""
    return lines.withColumn("line", F.regexp_replace("line", r"\r\z", ""))
