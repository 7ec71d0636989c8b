"""Tokenise a batch of texts without allocating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quadrel.llm.arrays import binary_column, lengths_to_offsets

_SPACE = ord(" ")


def _build_translation_table(lower_case: bool, punctuation: bool) -> bytes:
    """Build a byte translation table that maps separators to spaces. Non-ASCII bytes are never separators."""
    symbols = (bytes([code]) for code in range(256))
    translated = (
        (
            s
            if not s.isspace() and (punctuation or s.isalnum() or not s.isascii())
            else b" "
        )
        for s in symbols
    )
    table = b"".join(translated)
    return table.lower() if lower_case else table


VERBATIM = _build_translation_table(lower_case=False, punctuation=True)
LOWER_CASE = _build_translation_table(lower_case=True, punctuation=True)
ALPHANUMERIC = _build_translation_table(lower_case=True, punctuation=False)


@dataclass(frozen=True)
class Words:
    """Words indexed consecutively across a batch of texts. In `data` each word is followed by exactly one space."""

    data: np.ndarray
    byte_offsets: np.ndarray
    text_offsets: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array | pa.ChunkedArray, translation_table: bytes
    ) -> "Words":
        raw = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
        data = np.frombuffer(
            b" ".join([b"", *raw, b""]).translate(translation_table), np.uint8
        )
        is_word_byte = data != _SPACE
        word_ends = np.flatnonzero(is_word_byte[:-1] > is_word_byte[1:])
        text_starts = lengths_to_offsets(
            np.fromiter(map(len, raw), np.int64, len(raw)) + 1
        )
        packed = data[1:][is_word_byte[1:] | is_word_byte[:-1]]
        byte_offsets = np.concatenate([[0], np.flatnonzero(packed == _SPACE) + 1])
        return cls(packed, byte_offsets, np.searchsorted(word_ends, text_starts))

    def __len__(self) -> int:
        return len(self.byte_offsets) - 1

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.text_offsets)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.text_offsets, word_indices, side="right") - 1

    def encode(self) -> tuple[np.ndarray, pa.BinaryArray]:
        """Dictionary-encode the words and return their indices and the vocabulary."""
        encoded = binary_column(self.byte_offsets, self.data).dictionary_encode()
        return encoded.indices.to_numpy(), _strip_trailing_spaces(encoded.dictionary)

    def join(self, mask: np.ndarray) -> pa.StringArray:
        """Rebuild each text from the words selected by `mask`, separated by single spaces."""
        sizes = np.diff(self.byte_offsets)
        joined = binary_column(
            lengths_to_offsets(sizes * mask)[self.text_offsets],
            self.data[np.repeat(mask, sizes)],
        )
        return _strip_trailing_spaces(joined).view(pa.string())


def _strip_trailing_spaces(values: pa.BinaryArray) -> pa.BinaryArray:
    return pc.ascii_rtrim(values.view(pa.string()), " ").view(pa.binary())
