"""Encode texts to token ids with a ``tokenizers`` file, caching the ids of each distinct word within a task."""

import json
import os
from collections.abc import Iterable, Sequence
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")

# The word cache is cleared once it exceeds this size.
CACHE_BYTES = 48 << 20

WORDS_PER_CALL = 50

# UTF-8 leading bytes that cannot start a whitespace character. "<" is excluded because it starts special tokens.
STARTS_VISIBLE = np.array(
    [
        0x21 <= byte <= 0x7E or 0xC3 <= byte <= 0xE0 or byte >= 0xE4
        for byte in range(256)
    ]
)
STARTS_VISIBLE[ord("<")] = False
IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])
IS_STOP = np.array([byte in b".,;:!?" for byte in range(256)])


def read_tokenizer(name: str = DEFAULT_TOKENIZER, folder: str | None = None) -> str:
    """Read a tokenizer's JSON from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def respects_word_boundaries(tokenizer_json: str) -> bool:
    """Return whether this is a plain byte-level tokenizer whose tokens never cross a word boundary."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
            or config["model"].get("dropout")
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or _cuts(b" " + token["content"].encode()).any()
            for token in config["added_tokens"]
        )
    )


class Encoder:
    """Produces the same ids as running the tokenizer on whole texts, without adding special tokens.

    With ``by_words``, texts are split into words whose ids are cached. This is only valid for tokenizers that pass
    :func:`respects_word_boundaries`.
    """

    def __init__(self, tokenizer_json: str, by_words: bool) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = by_words
        self._known_words = self._known_ids = pa.array([], pa.large_binary())

        # A byte-level vocabulary represents each byte as one character, but added tokens are stored verbatim.
        sizes = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        sizes |= {
            i: len(token.content.encode())
            for i, token in self._tokenizer.get_added_tokens_decoder().items()
        }
        self._token_bytes = np.array(
            [sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)]
        )

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Return the token ids of each UTF-8 text, packed as little-endian 32-bit integers."""
        if not self._by_words:
            return [self._ids([text]).tobytes() for text in texts]
        data = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        is_boundary = _cuts(data)
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        ids, id_offsets = _from_binary_array(
            self._look_up(_to_binary_array(data, offsets))
        )
        return [
            ids[start:end]
            for start, end in pairwise(
                id_offsets[np.searchsorted(offsets, text_offsets)]
            )
        ]

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids. Cached words are dictionary-encoded first, so cache misses come last."""
        if self._known_words.nbytes + self._known_ids.nbytes > CACHE_BYTES:
            self._known_words = self._known_ids = words[:0]
        n_cached = len(self._known_words)
        indexed = pa.concat_arrays([self._known_words, words]).dictionary_encode()
        self._known_words = indexed.dictionary
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._encode_words(indexed.dictionary[n_cached:])]
        )
        return self._known_ids.take(indexed.indices[n_cached:])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, offsets = _from_binary_array(words)
        buffer = np.frombuffer(data + b" ", np.uint8)
        starts = offsets[:-1]
        is_spaced = (
            (buffer[starts] == ord(" "))
            & STARTS_VISIBLE[buffer[starts + 1]]
            & (np.diff(offsets) > 1)
        )
        other_ids = pa.array(
            [
                self._ids([word]).tobytes()
                for word in words.filter(~is_spaced).to_pylist()
            ],
            words.type,
        )
        ids = pa.concat_arrays(
            [other_ids, self._encode_spaced(words.filter(is_spaced))]
        )
        return ids.take(
            np.where(
                is_spaced, len(other_ids) + np.cumsum(is_spaced), np.cumsum(~is_spaced)
            )
            - 1
        )

    def _encode_spaced(self, words: pa.Array) -> pa.Array:
        """Encode space-prefixed words in batches, then split the ids by word using the tokens' byte lengths."""
        data, offsets = _from_binary_array(words)
        ids = self._ids(
            data[start:end]
            for start, end in pairwise([*offsets[:-1:WORDS_PER_CALL], offsets[-1]])
        )
        token_offsets = np.concatenate([[0], np.cumsum(self._token_bytes[ids])])
        return _to_binary_array(
            ids.tobytes(), np.searchsorted(token_offsets, offsets) * ID_TYPE.itemsize
        )

    def _ids(self, texts: Iterable[bytes]) -> np.ndarray:
        encode = self._tokenizer.encode_batch_fast
        ids_per_text = (
            encode([text.decode()], add_special_tokens=False)[0].ids for text in texts
        )
        return np.fromiter(chain.from_iterable(ids_per_text), ID_TYPE)


def _to_binary_array(data: bytes, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def _from_binary_array(values: pa.Array) -> tuple[bytes, np.ndarray]:
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def _cuts(data: bytes) -> np.ndarray:
    """Flag offsets where a byte-level tokenizer always splits: a word's leading space or trailing punctuation."""
    buffer = np.frombuffer(data, np.uint8)
    is_boundary = np.zeros(len(buffer) + 1, bool)
    is_boundary[:-2] = (buffer[:-1] == ord(" ")) & STARTS_VISIBLE.take(buffer[1:])
    is_boundary[1:-1] |= IS_ALPHANUMERIC.take(buffer[:-1]) & IS_STOP.take(buffer[1:])
    return is_boundary
