"""Prefilter a corpus to the byte windows that a suffix array must index to find every repeat.

Identical windows share a minimizer, their n-gram with the lowest hash (Schleimer, Wilkerson and Aiken,
SIGMOD 2003). A span is a run of consecutive windows with the same minimizer. Spans are deduplicated first,
since only the earliest copy can contain a first occurrence. A remaining span with a unique minimizer cannot
match any other; the rest are candidates (flagged ``suspect``). Once the candidates' bytes are ordered by
minimizer, windows that are unique among them are also dropped, and the remainder are sorted.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldscan.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    sizes_to_offsets,
    ranges,
    run_starts,
    true_runs,
)
from foldscan.llm.corpus import DOC_KEY_COLUMNS, split_batches

# Two spans are treated as duplicates if their minimizers and the XXH3 digests of their bytes match.
_SPAN_DTYPE = np.dtype(
    [
        ("minimizer", "<u4"),
        ("digest", "<u8"),
        *[(name, "<i8") for name in DOC_KEY_COLUMNS],
    ]
    + [
        ("start", "<i4"),
        ("n_windows", "<i4"),
        ("copy", "?"),
        ("suspect", "?"),
        ("settled", "?"),
    ]
)
_POSITION_COLUMNS = [*DOC_KEY_COLUMNS, "start"]

# Any large odd multiplier propagates input differences to the high bits.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15

_SPANS_PER_BUCKET = 1 << 19
_CACHED_BYTES = 1 << 15


def _hash_ngrams(data: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every complete n-gram of ``ngram_size`` bytes. The size must be a power of two."""
    width = min(ngram_size, 4)
    hashes = np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=1).astype(
        np.uint64
    )
    while width < ngram_size:
        hashes = (
            hashes[:-width] * np.uint64(pow(_HASH_MULTIPLIER, width, 1 << 64))
            + hashes[width:]
        )
        width *= 2
    return (hashes + np.uint64(1)) * np.uint64(_HASH_MULTIPLIER)


def _sliding_extreme(
    reducer: np.ufunc, values: np.ndarray, window_size: int
) -> np.ndarray:
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        values = reducer(values[:-step], values[step:])
        width = width + step
    return values


def _mix_hash(values: np.ndarray) -> np.ndarray:
    for _ in range(2):
        values = (values ^ values >> 32) * np.uint64(_HASH_MULTIPLIER)
    return values ^ values >> 32


def _flag_duplicate_spans(
    spans: np.ndarray, minimizers: np.ndarray, combine_copies: bool
) -> np.ndarray:
    """Flag duplicates and candidates in place, and return a mask of all but the first span per minimizer."""
    order = np.argsort(minimizers)
    is_first = run_starts(minimizers[order])
    indices = order[~(is_first & np.roll(is_first, -1))]
    indices = indices[
        np.lexsort(
            [
                *[
                    spans[name][indices]
                    for name in reversed(["digest", *_POSITION_COLUMNS])
                ],
                minimizers[indices],
            ]
        )
    ]
    colliding = spans.take(indices)
    is_first = run_starts(minimizers[indices])

    is_original = is_first | run_starts(colliding["digest"]) | (not combine_copies)
    group_ids = np.cumsum(is_first) - 1
    original_indices = np.flatnonzero(is_original)[np.cumsum(is_original) - 1]
    spans["copy"][indices] |= np.any(
        [
            colliding[name] != colliding[name][original_indices]
            for name in _POSITION_COLUMNS
        ],
        axis=0,
    )
    spans["suspect"][indices] = (
        np.bincount(group_ids, colliding["suspect"] | is_original & ~is_first)[
            group_ids
        ]
        > 0
    )
    return np.bincount(indices[~is_first], minlength=len(spans)) > 0


@dataclass(frozen=True)
class RepeatPrefilter:
    """Prefilter for windows of ``length`` bytes, limited to minimizer hash shard ``share`` of ``n_shares``."""

    length: int
    share: int = 0
    n_shares: int = 1
    combine_copies: bool = True

    @property
    def _gram(self) -> int:
        return 1 << max(2 * self.length // 3, 1).bit_length() - 1

    def _minimizers(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and hash of every n-gram with the lowest hash in some window, including ties."""
        max_offset = self.length - self._gram
        padded = np.pad(data, (max_offset, self.length))
        positions = []
        hashes = []
        for start in range(0, len(data), _CACHED_BYTES):
            ngram_hashes = _hash_ngrams(
                padded[start : start + _CACHED_BYTES + max_offset + self.length - 1],
                self._gram,
            )
            max_of_minima = _sliding_extreme(
                np.maximum,
                _sliding_extreme(np.minimum, ngram_hashes, max_offset + 1),
                max_offset + 1,
            )
            indices = np.flatnonzero(
                ngram_hashes[max_offset : len(ngram_hashes) - max_offset]
                == max_of_minima
            )
            positions.append(indices + start)
            hashes.append(max_of_minima[indices])
        return np.concatenate(positions), np.concatenate(hashes)

    def _stretches(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the spans of a batch of texts in order, and a well-mixed hash of each span's minimizer."""
        data, offsets = to_byte_buffer(batch["data"])
        positions, hashes = self._minimizers(data)
        # An n-gram becomes the minimizer on entering the window or, if the previous one is smaller, when that exits.
        starts = positions - (self.length - self._gram)
        starts[1:] = np.where(hashes[:-1] < hashes[1:], positions[:-1] + 1, starts[1:])
        bounds = np.maximum.accumulate(np.append(starts, len(data)))
        row_indices = np.searchsorted(offsets[:-1], positions, "right") - 1
        starts = np.maximum(bounds[:-1], offsets[row_indices])
        ends = np.minimum(bounds[1:], offsets[row_indices + 1] - self.length + 1)
        hashes = _mix_hash(hashes)
        selected = np.flatnonzero(
            (starts < ends) & (hashes % self.n_shares == self.share)
        )
        starts = starts[selected]
        ends = ends[selected]
        row_indices = row_indices[selected]

        spans = np.zeros(len(selected), _SPAN_DTYPE)
        contents = map(
            data.tobytes().__getitem__,
            map(slice, starts.tolist(), (ends + self.length - 1).tolist()),
        )
        spans["digest"] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, contents), np.uint64, len(selected)
        )
        spans["start"], spans["n_windows"] = (
            starts - offsets[row_indices],
            ends - starts,
        )
        for name in DOC_KEY_COLUMNS:
            spans[name] = batch[name].to_numpy()[row_indices]
        return spans, hashes[selected]

    def _groups(self, spans: np.ndarray) -> np.ndarray:
        """Return a grouping key shared by identical windows.

        Without ``combine_copies`` the key is constant, to avoid splitting duplicates at every span boundary.
        """
        return (
            spans["minimizer"]
            if self.combine_copies
            else np.zeros_like(spans["minimizer"])
        )

    def _messages(self, batch: pa.RecordBatch, n_buckets: int) -> pa.RecordBatch:
        """Serialize a batch's spans into one row per shuffle bucket.

        To avoid skew from frequent minimizers, only one span per minimizer goes to that minimizer's bucket. The rest
        are resolved locally: adjacent spans with the same flags and group are merged and sent to arbitrary buckets.
        """
        spans, hashes = self._stretches(batch)
        spans["settled"] = _flag_duplicate_spans(spans, hashes, self.combine_copies)
        spans["minimizer"] = hashes
        matches_prev = ~np.any(
            [
                run_starts(spans[name])
                for name in (*DOC_KEY_COLUMNS, "copy", "suspect", "settled")
            ],
            axis=0,
        )
        matches_prev &= spans["copy"] | ~run_starts(self._groups(spans))
        is_adjacent = spans["start"] == np.roll(spans["start"] + spans["n_windows"], 1)
        merge_starts = np.flatnonzero(~(spans["settled"] & matches_prev & is_adjacent))
        spans["n_windows"][merge_starts] = np.add.reduceat(
            spans["n_windows"], merge_starts
        )
        spans = spans.take(merge_starts)
        salted_hashes = _mix_hash(
            (spans["doc_order"] ^ spans["text_hash"] ^ merge_starts << 32).view(
                np.uint64
            )
        )
        hashes = np.where(spans["settled"], salted_hashes, hashes[merge_starts])

        buckets = ((hashes >> 32) * np.uint64(n_buckets) >> 32).astype(
            np.min_scalar_type(n_buckets)
        )
        order = np.argsort(buckets, kind="stable")
        starts = np.flatnonzero(run_starts(buckets[order]))
        serialized = to_binary_array(spans.take(order), np.append(starts, len(spans)))
        return pa.record_batch(
            {"bucket": buckets[order[starts]].astype(np.int64), "stretches": serialized}
        )

    def verdicts(self, texts_df: DataFrame, n_bytes: int) -> DataFrame:
        """Return each document's ``[start, end)`` ranges of windows that are later duplicates or candidates.

        Candidates can only match within the same ``group``, which is null for duplicates.
        ``texts_df`` holds each document's key columns and its bytes as ``data``, about ``n_bytes`` in total.
        """
        estimated_spans = 2 * n_bytes / (self.length - self._gram + 2) / self.n_shares
        n_buckets = max(math.ceil(estimated_spans / _SPANS_PER_BUCKET), 1)

        def bucket_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                self._messages(chunk, n_buckets)
                for chunk in split_batches(batches, "data")
            )

        def classify_spans(bucket: pa.Table) -> pa.Table:
            spans = to_byte_buffer(bucket["stretches"])[0].view(_SPAN_DTYPE)
            resolved = spans.compress(spans["settled"])
            unresolved = spans.compress(~spans["settled"])
            _flag_duplicate_spans(
                unresolved, unresolved["minimizer"].copy(), self.combine_copies
            )
            spans = np.concatenate(
                [
                    part.compress(part["copy"] | part["suspect"])
                    for part in (resolved, unresolved)
                ]
            )
            starts = spans["start"].astype(np.int64)
            window_ranges = {"start": starts, "end": starts + spans["n_windows"]}
            groups = pa.array(self._groups(spans), pa.int64(), mask=spans["copy"])
            return pa.table(
                {
                    **{name: spans[name] for name in DOC_KEY_COLUMNS},
                    "group": groups,
                    **window_ranges,
                }
            )

        bucketed_df = texts_df.filter(F.length("data") >= self.length).mapInArrow(
            bucket_spans, "bucket long, stretches binary"
        )
        schema = "doc_order long, text_hash long, group long, start long, end long"
        return bucketed_df.groupBy("bucket").applyInArrow(classify_spans, schema)

    def narrowed(self, candidates: pa.RecordBatch) -> pa.RecordBatch:
        """Drop unique windows from the ``data`` of consecutive candidates sorted by ``group``.

        The first and last groups may continue in other batches, so all their windows are kept.
        """
        data, offsets = to_byte_buffer(candidates["data"])
        groups = candidates["group"].to_numpy()
        n_windows = np.diff(offsets) - self.length + 1
        window_starts = ranges(offsets[:-1], n_windows)
        ngram_size = 1 << self.length.bit_length() - 1
        ngram_hashes = _hash_ngrams(data, ngram_size)
        hashes = (
            _mix_hash(ngram_hashes[window_starts])
            + ngram_hashes[window_starts + self.length - ngram_size]
        )
        _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        keep_mask = np.zeros(len(data), bool)
        keep_mask[window_starts] = (counts[inverse] > 1) | np.repeat(
            np.isin(groups, groups[[0, -1]]), n_windows
        )

        starts, ends = true_runs(keep_mask)
        row_indices = np.searchsorted(offsets, starts, "right") - 1
        sizes = ends - starts + self.length - 1
        positions = {
            name: candidates[name].to_numpy()[row_indices] for name in _POSITION_COLUMNS
        }
        positions["start"] += starts - offsets[row_indices]
        return pa.record_batch(
            {
                **positions,
                "data": to_binary_array(
                    data[ranges(starts, sizes)], sizes_to_offsets(sizes)
                ),
            }
        )
