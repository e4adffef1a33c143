"""Column expressions for text, and helpers that add columns without name collisions with the input."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE}]+"


def sanitize_text(name: str = "text") -> Column:
    """Return a text column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is referenced inside a higher-order function."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def remove_spans(text: Column, separators: str, spans: Column) -> Column:
    """Remove the words in the given ``start, end`` spans, preserving the layout of the remaining text.

    ``separators`` is the body of a regex character class. Each word is removed with its trailing separators. Spans
    may overlap, but both their starts and their ends must be in ascending order.
    """

    def join_remaining_words(words: Column) -> Column:
        gap_starts = F.concat(F.array(F.lit(0)), spans["end"])
        gap_ends = F.concat(spans["start"], F.array(F.size(words)))
        gaps = F.zip_with(
            gap_starts,
            gap_ends,
            lambda start, end: F.slice(
                words, start + 1, F.greatest(end - start, F.lit(0))
            ),
        )
        return F.concat_ws(
            "", F.regexp_extract(text, f"^[{separators}]*", 0), F.flatten(gaps)
        )

    return evaluate_once(
        F.regexp_extract_all(text, F.lit(f"[^{separators}]+[{separators}]*"), 0),
        join_remaining_words,
    )


def unique_column_name(df: DataFrame) -> str:
    """Return a column name that is longer than any in ``df`` and therefore cannot collide."""
    return "_" * max(map(len, df.columns)) + "held"


def flatten_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a top-level column, overwriting any column of the same name."""
    temp_name = unique_column_name(df)
    struct_df = df.withColumn(temp_name, struct_col)
    return struct_df.withColumns(
        {
            field: F.col(temp_name)[field]
            for field in struct_df.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def nest_row(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Nest each input row in a ``doc`` struct alongside the given columns. ``select("doc.*")`` restores the row."""
    return docs.select(F.struct("*").alias("doc"), *columns)


def unnest_row_with_text(nested_df: DataFrame, new_text: Column) -> DataFrame:
    """Reverse :func:`nest_row`, updating ``text`` and ``n_chars`` (if present) where ``new_text`` is not null."""
    doc_schema = nested_df.schema["doc"].dataType
    doc = F.col("doc").withField("text", F.coalesce(new_text, "doc.text"))
    if "n_chars" in doc_schema.names:
        doc = doc.withField(
            "n_chars",
            F.coalesce(
                F.length(new_text).cast(doc_schema["n_chars"].dataType), "doc.n_chars"
            ),
        )
    return nested_df.select(doc.alias("doc")).select("doc.*")
