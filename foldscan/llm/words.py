"""Vectorized tokenization of text into search terms, without creating a Python object per token."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foldscan.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    sizes_to_offsets,
    ranges,
    true_runs,
)

# Byte lookup table: true for ASCII letters, digits and any byte of a multi-byte character.
_IN_WORD = bytes(
    byte > 127 or chr(byte) in string.ascii_letters + string.digits
    for byte in range(256)
)

# UTF-8 lead byte and sequence length for U+0080-U+00BF and U+2000-U+2FFF: spaces, quotes, dashes and symbols.
_PUNCTUATION_LEADS = {0xC2: 2, 0xE2: 3}


class Words(NamedTuple):
    """Tokens for a batch of texts. Text ``i`` maps to ``words[offsets[i]:offsets[i + 1]]``."""

    words: pa.BinaryArray
    offsets: np.ndarray

    def ids(self, vocabulary: pa.BinaryArray) -> np.ndarray:
        """Return the vocabulary index of each token, or -1 if it is out of vocabulary."""
        return (
            pc.index_in(self.words, vocabulary)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )


def to_space_terminated_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte buffer and offsets, appending a space to each text so tokens cannot span texts."""
    return to_byte_buffer(pc.binary_join_element_wise(texts.cast(pa.string()), "", " "))


def translate_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table. Several times faster than array indexing."""
    return np.frombuffer(bytearray(data).translate(table), np.uint8)


def split_words(texts: pa.Array) -> Words:
    """Tokenize texts into lowercase runs of letters and digits."""
    data, text_offsets = to_space_terminated_bytes(pc.utf8_lower(texts))
    word_mask = translate_bytes(data, _IN_WORD).view(bool)
    for lead_byte, length in _PUNCTUATION_LEADS.items():
        punctuation_starts = np.flatnonzero(data == lead_byte)
        word_mask[
            ranges(punctuation_starts, np.full(len(punctuation_starts), length))
        ] = False
    starts, ends = true_runs(word_mask)
    return Words(
        to_binary_array(data[word_mask], sizes_to_offsets(ends - starts)),
        np.searchsorted(starts, text_offsets),
    )
