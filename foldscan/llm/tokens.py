"""Document tokenization using a Hugging Face ``tokenizers`` file."""

import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from foldscan.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    sizes_to_offsets,
    offsets_to_row_indices,
    ranges,
)
from foldscan.llm.corpus import split_batches, select_texts
from foldscan.llm.words import translate_bytes

# Token ids are stored as little-endian uint32 so that training jobs can memory-map them without parsing.
TOKEN_DTYPE = np.dtype("<u4")

_CACHE_BYTES = 48 << 20
_WORDS_PER_CALL = 256

# Byte lookup table of flags: 1 if not a space or control character, plus 2 if an ASCII letter or digit.
_ENDS_WORD = bytes((byte > 32) + 2 * bytes([byte]).isalnum() for byte in range(256))

# Byte lookup table: the _ENDS_WORD flag that, if set on the preceding byte, guarantees a token boundary.
_STARTS_WORD = bytes(
    1 if byte in b" \n" else 2 if byte in b".," else 0 for byte in range(256)
)


class Encoder:
    """Tokenizer wrapper that caches token ids per word when that is equivalent to encoding the full text.

    This holds for plain byte-level BPE, whose merges never cross word boundaries. Other tokenizers
    fall back to encoding full texts.
    """

    def __init__(self, definition: str, special_tokens_as_text: bool):
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = special_tokens_as_text
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        is_plain_byte_level = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        may_span_words = any(
            token.lstrip or token.rstrip or set(token.content) & set(" \n.,")
            for token in added_tokens
        )
        vocabulary = tokenizer.get_vocab()
        is_lossless = tokenizer.normalizer is None and vocabulary.keys() >= set(
            ByteLevel.alphabet()
        )
        self._by_word = (
            is_plain_byte_level
            and is_lossless
            and not may_span_words
            and all(token.content.isascii() for token in added_tokens)
        )
        self._token_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)
        self._known_words = self._known_ids = pa.array([], pa.binary())

    def _encode_anew(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Return each word's packed ids, bypassing the cache. Words are encoded in batches and split by token byte length."""
        strings = words.cast(pa.string()).to_numpy(False).tolist()
        batch_size = _WORDS_PER_CALL if self._by_word else 1
        batches = (
            [strings[start : start + batch_size]]
            for start in range(0, len(strings), batch_size)
        )
        encode = partial(
            self._tokenizer.encode_batch_fast,
            is_pretokenized=True,
            add_special_tokens=False,
        )
        batch_ids = [np.array(encode(batch)[0].ids, TOKEN_DTYPE) for batch in batches]
        ids = np.concatenate([np.zeros(0, TOKEN_DTYPE), *batch_ids])
        if self._by_word:
            return to_binary_array(
                ids,
                np.searchsorted(
                    sizes_to_offsets(self._token_bytes[ids]), to_byte_buffer(words)[1]
                ),
            )
        return to_binary_array(ids, sizes_to_offsets(list(map(len, batch_ids))))

    def _ids(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Return the packed ids of distinct words. The cache keeps the first words seen, which tend to be frequent."""
        word_indices = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(word_indices >= 0)
        cache_misses = np.flatnonzero(
            np.bincount(word_indices[cache_hits], minlength=len(words)) == 0
        )
        new_ids = self._encode_anew(words.take(cache_misses))
        ids = pa.concat_arrays([self._known_ids.take(cache_hits), new_ids]).take(
            np.argsort(np.append(word_indices[cache_hits], cache_misses))
        )
        if self._known_words.nbytes + self._known_ids.nbytes < _CACHE_BYTES:
            self._known_words = pa.concat_arrays(
                [self._known_words, words.take(cache_misses)]
            )
            self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        return ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets into them."""
        data, text_offsets = to_byte_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word:
            is_boundary[1:-1] = (
                translate_bytes(data, _ENDS_WORD)[:-1]
                & translate_bytes(data, _STARTS_WORD)[1:]
            )
            # Non-ASCII whitespace starts with one of these lead bytes and may share a token with a following space.
            is_boundary[2:] &= data[:-1] != 0xC2
            is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(is_boundary)
        words = to_binary_array(data, starts).dictionary_encode()
        ids, offsets = to_byte_buffer(self._ids(words.dictionary).take(words.indices))
        return (
            ids.view(TOKEN_DTYPE),
            offsets[np.searchsorted(starts, text_offsets)] // TOKEN_DTYPE.itemsize,
        )


def default_tokenizer() -> str:
    """Return the path of the byte-level BPE file in the folder set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError("set TOKENIZER_DIR to the folder that holds byte_bpe_50k.json")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    max_tokens: int,
    special_tokens_as_text: bool = False,
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id`` and split into chunks of ``max_tokens`` (the last may be shorter).

    Each chunk has ``doc_id``, its ``start`` and ``length`` in tokens, the document's token count
    ``doc_tokens`` and the packed ``token_ids``. A null or empty text yields only the EOS token. The
    tokenizer file is read on the driver and broadcast.
    """
    # Python workers cache broadcast values across tasks, so the encoder and its word cache are reused too.
    broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if "encoder" not in broadcast.value:
            # Spark allocates one core to this worker, so stop the tokenizer from starting a thread per host core.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            broadcast.value["encoder"] = Encoder(
                broadcast.value["definition"], special_tokens_as_text
            )
        for batch in split_batches(batches, "text", 4 << 20):
            ids, offsets = broadcast.value["encoder"].encode(batch["text"])
            doc_tokens = np.diff(offsets) + 1
            n_chunks = -(-doc_tokens // max_tokens)
            row_indices = offsets_to_row_indices(sizes_to_offsets(n_chunks))
            start = ranges(np.zeros_like(n_chunks), n_chunks) * max_tokens
            length = np.minimum(doc_tokens[row_indices] - start, max_tokens)
            packed_ids = to_binary_array(
                np.insert(ids, offsets[1:], eos_token_id), sizes_to_offsets(length)
            )
            columns = [
                batch["doc_id"].take(row_indices),
                start,
                length,
                doc_tokens[row_indices],
                packed_ids,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "start", "length", "doc_tokens", "token_ids"]
            )

    return select_texts(docs).mapInArrow(
        tokenize_partition,
        "doc_id long, start long, length long, doc_tokens long, token_ids binary",
    )
