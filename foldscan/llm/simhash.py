"""Near-duplicate detection with SimHash (Charikar, STOC 2002): similar texts get fingerprints that differ in few bits."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, struct

from foldscan.llm.arrays import (
    sizes_to_offsets,
    offsets_to_row_indices,
    ranges,
    true_runs,
)
from foldscan.llm.corpus import DOC_KEY_COLUMNS, with_doc_keys, apply_text_udf
from foldscan.llm.hamming_join import find_spanning_edges
from foldscan.llm.words import translate_bytes, to_space_terminated_bytes
from foldscan.operators.components import connected_components
from foldscan.operators.groups import skew_safe_join, with_group_totals
from foldscan.storage import Scratch

HASH_SEED = 42

# Byte lookup table: 0 for ASCII whitespace, 1 otherwise.
_IN_WORD = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))


def simhashes(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute each text's SimHash as a signed long. A bit is set if it is set in over half of the shingle hashes."""
    hashes, offsets = _shingle_hashes(texts, shingle_words)
    bin_offsets = offsets_to_row_indices(offsets) * 256
    shingle_counts = np.diff(offsets)
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(shingle_counts)).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(np.packbits(majority, axis=1, bitorder="little").view("<i8")[:, 0])


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the XXH64 hash of every shingle and the per-text offsets into those hashes."""
    data, text_offsets = to_space_terminated_bytes(pc.ascii_lower(texts))
    data, word_mask = data.copy(), translate_bytes(data, _IN_WORD).view(bool)
    starts, ends = true_runs(word_mask)
    # Keep exactly one space after each word so that every shingle is a slice of the same buffer.
    data[ends], word_mask[ends] = ord(" "), True
    normalized = data[word_mask].tobytes()
    word_starts = sizes_to_offsets(ends - starts + 1)

    first_word = np.searchsorted(starts, text_offsets)
    n_words = np.diff(first_word)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    shingle_starts = ranges(first_word[:-1], n_shingles)
    shingle_ends = shingle_starts + np.repeat(
        np.minimum(n_words, shingle_words), n_shingles
    )
    slices = map(
        slice,
        word_starts[shingle_starts].tolist(),
        (word_starts[shingle_ends] - 1).tolist(),
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(normalized.__getitem__, slices), repeat(HASH_SEED)
    )
    return np.fromiter(hashes, "<u8", len(shingle_starts)), sizes_to_offsets(n_shingles)


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's document key, ``doc_id``, ``fingerprint`` and ``component`` (a representative fingerprint)."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    fingerprint = apply_text_udf(
        lambda texts: simhashes(texts, shingle_words), "long", "document.text"
    )
    with Scratch() as scratch:
        fingerprints = scratch.result(
            with_doc_keys(docs).select(
                *DOC_KEY_COLUMNS, "document.doc_id", fingerprint.alias("fingerprint")
            )
        )
        edges = find_spanning_edges(
            scratch.table(fingerprints.select("fingerprint").distinct()), max_distance
        )
        components = scratch.result(
            connected_components(edges, "a", "b").toDF("fingerprint", "component")
        )
    joined = skew_safe_join(fingerprints, components, ["fingerprint"], "left")
    return joined.withColumn("component", coalesce("component", "fingerprint"))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint``, ``component_id`` (its group's minimum id) and ``group_size``.

    Text is split on ASCII whitespace, with A-Z lowercased. Groups are the connected components of
    fingerprints within Hamming distance ``max_distance``. Fingerprints are deduplicated before the join.

    A text with fewer than ``shingle_words`` words forms a single shingle. A null or blank text has
    fingerprint zero and is matched like any other. Every row is returned, including duplicates, and
    ``component_id`` is null only if all ids in the group are null. Long texts are not truncated, and
    tied bits are set to 0. Other columns are ignored. Empty input produces empty output.
    """
    aggregates = F.min("doc_id").alias("component_id"), count("*").alias("group_size")
    groups = with_group_totals(
        _assign_components(docs, shingle_words, max_distance),
        ["component"],
        *aggregates
    )
    return groups.select("doc_id", "fingerprint", "component_id", "group_size")


def remove_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per :func:`near_duplicate_groups` group, choosing the smallest id (nulls last)."""
    min_keys = (
        _assign_components(docs, shingle_words, max_distance)
        .groupBy("component")
        .agg(F.min(struct(*DOC_KEY_COLUMNS)))
    )
    canonical_docs = with_doc_keys(docs).join(
        min_keys.toDF("component", "first").select("first.*"),
        DOC_KEY_COLUMNS,
        "left_semi",
    )
    return canonical_docs.dropDuplicates(DOC_KEY_COLUMNS).select("document.*")
