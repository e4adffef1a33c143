"""Fill-in-the-middle (FIM): move a random span of each text to its end to train infilling (Bavarian et al., 2022).

Spark samples the split points and assembles the output. Python only resolves the split points to offsets, using the
chunk cache in :mod:`halfstar.llm.chunk_memo`. Each task has its own cache, because recomputing a chunk summary is
cheaper than shuffling it. As a result, the corpus is read once with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, permutations, product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from halfstar.llm.chunk_memo import UNITS, ChunkCache, ChunkedText, content_chunks
from halfstar.llm.columns import unique_column_name, sanitize_text
from halfstar.llm.tasks import configure_arrow_batch_size, batch_by_bytes

_OFFSET_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("n_units", "n_chars", "n_bytes")]
)
CUTS_TYPE = pa.struct(
    [
        ("n_units", pa.int64()),
        ("has_marker", pa.bool_()),
        ("first", _OFFSET_TYPE),
        ("second", _OFFSET_TYPE),
    ]
)

# The three parts, and their order in each FIM format.
PARTS = ("prefix", "suffix", "middle")
PART_ORDER_BY_FORMAT = {
    "psm": ("prefix", "suffix", "middle"),
    "spm": ("suffix", "prefix", "middle"),
}


@dataclass(frozen=True)
class FillInMiddle:
    """Applies FIM to ``percent`` of the texts, using the suffix-first (SPM) format for ``spm_percent`` of those.

    Texts are split on ``unit`` boundaries: ``code_point``, ``word`` or ``line``. ``markers`` are the sentinel tokens
    that precede the prefix, suffix and middle.
    """

    percent: int = 90
    spm_percent: int = 20
    unit: str = "code_point"
    seed: int = 1
    markers: tuple[str, str, str] = ("<P>", "<S>", "<M>")

    def __post_init__(self) -> None:
        if self.unit not in UNITS or not (
            0 <= self.percent <= 100 and 0 <= self.spm_percent <= 100
        ):
            raise ValueError(f"Invalid settings: {self}")
        has_nested_marker = any(a in b for a, b in permutations(self.markers, 2))
        marker_pairs = product(self.markers, repeat=2)
        if has_nested_marker or any(
            b.startswith(a[i:]) for a, b in marker_pairs for i in range(1, len(a))
        ):
            raise ValueError(
                f"Texts could not be restored, since these markers can overlap: {self.markers}"
            )

    def transform(self, docs: DataFrame) -> DataFrame:
        """Add ``n_units, form, prefix_chars, middle_chars, output``, replacing existing columns with those names.

        The two split points are sampled uniformly and may coincide, which leaves the middle empty. Split points and
        format are deterministic given the seed and ``doc_id``, so duplicate rows get identical results; a null id is
        hashed as an empty string. A text that is not sampled, contains a marker, or is empty or null gets the form
        ``plain``: its output is the original text (empty for null) and both lengths are null. Texts are never
        truncated, and empty input returns no rows.
        """
        configure_arrow_batch_size(docs.sparkSession)
        temp_col = unique_column_name(docs)
        text = sanitize_text()
        splits = F.col(temp_col)
        first, second = splits["first"], splits["second"]
        is_fim = (
            (splits["n_units"] > 0)
            & ~splits["has_marker"]
            & (self._draw(2) % 100 < self.percent)
        )
        is_spm = self._draw(3) % 100 < self.spm_percent
        byte_ranges = {
            "prefix": (F.lit(0), first["n_bytes"]),
            "middle": (first["n_bytes"], second["n_bytes"]),
            "suffix": (second["n_bytes"], F.octet_length(text)),
        }

        def format_part(part: str) -> Column:
            start, end = (offset.cast("int") for offset in byte_ranges[part])
            content = F.substring(text.cast("binary"), start + 1, end - start)
            return F.concat(F.lit(self._marker(part)), content.cast("string"))

        outputs = {
            form: F.concat(*map(format_part, parts))
            for form, parts in PART_ORDER_BY_FORMAT.items()
        }
        new_columns = {
            "n_units": splits["n_units"],
            "form": F.when(~is_fim, "plain").when(is_spm, "spm").otherwise("psm"),
            "prefix_chars": F.when(is_fim, first["n_chars"]),
            "middle_chars": F.when(is_fim, second["n_chars"] - first["n_chars"]),
            "output": F.when(~is_fim, text)
            .when(is_spm, outputs["spm"])
            .otherwise(outputs["psm"]),
        }
        return (
            docs.withColumn(temp_col, self._cuts(text))
            .withColumns(new_columns)
            .drop(temp_col)
        )

    def restored(self, output: str = "output", form: str = "form") -> Column:
        """Reconstruct the original text using only the ``output`` and ``form`` columns."""

        def extract_part(part: str, order: tuple[str, ...]) -> Column:
            remainder = F.substring_index(output, self._marker(part), -1)
            next_parts = order[order.index(part) + 1 :]
            return (
                F.substring_index(remainder, self._marker(next_parts[0]), 1)
                if next_parts
                else remainder
            )

        text = F.when(F.col(form) == "plain", F.col(output))
        for format_name, order in PART_ORDER_BY_FORMAT.items():
            original_parts = (
                extract_part(part, order) for part in ("prefix", "middle", "suffix")
            )
            text = text.when(F.col(form) == format_name, F.concat(*original_parts))
        return text

    def _marker(self, part: str) -> str:
        return self.markers[PARTS.index(part)]

    def _draw(self, index: int) -> Column:
        """Return the pseudorandom 32-bit integer at ``index`` in the hash of the seed and ``doc_id``."""
        digest = F.sha2(
            F.concat_ws("", F.lit(f"{self.seed}:"), F.col("doc_id").cast("string")), 256
        )
        return F.conv(F.substring(digest, 8 * index + 1, 8), 16, 10).cast("long")

    def _cuts(self, text: Column) -> Column:
        unit = UNITS[self.unit]
        markers = [marker.encode() for marker in self.markers]

        def find_split_offsets(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            cache = ChunkCache(unit, markers)
            for texts, draws in batches:
                chunked_texts = map(
                    cache.measure,
                    chain.from_iterable(map(content_chunks, batch_by_bytes(texts))),
                )
                yield pa.array(
                    list(map(_cut, chunked_texts, draws.to_pylist())), CUTS_TYPE
                )

        draws = F.array(self._draw(0), self._draw(1))
        return F.arrow_udf(
            find_split_offsets, from_arrow_type(CUTS_TYPE)
        ).asNondeterministic()(text, draws)


def _cut(text: ChunkedText, draws: list[int]) -> tuple:
    first, second = sorted(draw % (text.n_units + 1) for draw in draws)
    return text.n_units, text.has_marker, text.after(first), text.after(second)
