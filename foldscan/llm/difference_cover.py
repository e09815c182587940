"""Distributed suffix sorting with the difference cover {1, 2} modulo 3 (Kärkkäinen and Sanders, ICALP 2003).

The triples at the sample positions are sorted and assigned lexicographic names, the suffixes of the
reduced string are sorted recursively, and their ranks are used to merge in the remaining suffixes.
Suffixes are ordered by exactly their first ``depth`` symbols. This bounds the recursion depth, keeps
each block independent of other blocks' bytes, and guarantees that equal-ranked suffixes share that prefix.

Every sort is a sample sort over all blocks, as in Kulla and Sanders (Parallel Computing, 2007). A key
is a row of big-endian bytes, and the keys of each (block, bucket) pair are shuffled as one packed value.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from foldscan.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    sizes_to_offsets,
    run_starts,
)
from foldscan.storage import Scratch

# The splitters are sent to every task, so their number is capped.
MAX_BUCKETS = 1 << 16

# Parquet settings for multi-megabyte rows, which would otherwise be buffered and read hundreds at a time.
LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}

_SAMPLES_PER_BUCKET = 16
_RANK_BYTES = 3

# Up to this depth, the compared prefixes are shorter than their merge keys, so they are sorted directly.
_DIRECT_DEPTH = 10

# Maps two residues modulo 3 to the offset at which both are sampled, and which of its two sample ranks each uses.
_RESIDUE_COMPARISONS = {(1, 2): (0, 0, 0), (0, 1): (1, 0, 1), (0, 2): (2, 1, 1)}

Ranking = Callable[[np.ndarray], np.ndarray]


def byte_ranks(keys: np.ndarray) -> np.ndarray:
    """Rank each row of bytes by the number of smaller rows. Only tied rows are sorted on subsequent bytes."""
    padded = np.zeros((len(keys), -(-keys.shape[1] // 4) * 4), np.uint8)
    padded[:, : keys.shape[1]] = keys
    order = np.arange(len(keys))
    tied = np.arange(len(keys))
    is_run_start = order == 0
    for word in padded.view(">u4").T:
        rows = order[tied]
        sort_keys = np.cumsum(is_run_start[tied]) << 32 | word[rows]
        permutation = np.argsort(sort_keys)
        order[tied] = rows[permutation]
        is_run_start[tied] = starts = run_starts(sort_keys[permutation])
        tied = tied[~(starts & np.roll(starts, -1))]
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.maximum.accumulate(np.arange(len(keys)) * is_run_start)
    return ranks


def _dense_rank_groups(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group equal ranks, returning each element's dense rank and the index of each group's first element."""
    is_present = np.bincount(ranks) > 0
    groups = (np.cumsum(is_present) - 1)[ranks]
    first_idx = np.full(np.count_nonzero(is_present), len(ranks))
    np.minimum.at(first_idx, groups, np.arange(len(ranks)))
    return groups, first_idx


def _sample_positions(size: int) -> np.ndarray:
    """Return the start positions of complete triples at 1 modulo 3, followed by those at 2 modulo 3."""
    return np.append(np.arange(1, size - 2, 3), np.arange(2, size - 2, 3))


def _next_sample_indices(starts: np.ndarray, size: int) -> list[np.ndarray]:
    """Return indices into :func:`_sample_positions` for the two samples in each suffix's first three positions."""
    quotients, residues = np.divmod(starts, 3)
    mod1_idx = quotients + (residues == 2)
    mod2_idx = quotients + (size - 1) // 3
    return [
        np.where(residues == 2, mod2_idx, mod1_idx),
        np.where(residues == 2, mod1_idx, mod2_idx),
    ]


@dataclass(frozen=True)
class _Level:
    """One level of the recursion, whose suffixes are compared on ``depth`` symbols of ``width`` bytes."""

    number: int
    depth: int
    width: int
    name_width: int

    def below(self) -> "_Level":
        """Return the next recursion level. Its suffixes, offset by two symbols, must fit within this level's depth."""
        width = min(3 * self.width, self.name_width)
        return replace(
            self, number=self.number + 1, depth=(self.depth - 2) // 3, width=width
        )

    def _wanted(self, block: dict) -> np.ndarray:
        """Return the start positions of the suffixes whose ranks the parent levels need."""
        mask = np.unpackbits(
            np.frombuffer(block["wanted"], np.uint8), count=block["size"]
        )
        for _ in range(self.number):
            sample_indices = _next_sample_indices(np.flatnonzero(mask), len(mask))
            mask = np.zeros(len(_sample_positions(len(mask))), bool)
            mask[np.concatenate(sample_indices)] = True
        return np.flatnonzero(mask)

    def _symbols(self, block: dict, starts: np.ndarray, count: int) -> np.ndarray:
        return sliding_window_view(
            np.frombuffer(block["symbols"], np.uint8), count * self.width
        )[starts * self.width]

    def prefixes(self, block: dict) -> np.ndarray:
        """Return the first ``depth`` symbols of each selected suffix."""
        return self._symbols(block, self._wanted(block), self.depth)

    def triples(self, block: dict) -> np.ndarray:
        """Return the triples at the sample positions."""
        return self._symbols(
            block, _sample_positions(len(block["symbols"]) // self.width), 3
        )

    def merge_keys(self, block: dict) -> np.ndarray:
        """Build a key per selected suffix: its residue, two symbols, two sample ranks and the tail they don't cover."""
        starts = self._wanted(block)
        n_covered = 3 * self.below().depth
        ranks = np.zeros(
            (
                len(_sample_positions(size := len(block["symbols"]) // self.width)),
                self.name_width,
            ),
            np.uint8,
        )
        ranks[self.below()._wanted(block)] = np.frombuffer(
            block["ranks"], np.uint8
        ).reshape(-1, self.name_width)
        head = self._symbols(block, starts, 2)
        tail = self._symbols(block, starts + n_covered, self.depth - n_covered)
        sample_ranks = [
            ranks.take(indices, axis=0)
            for indices in _next_sample_indices(starts, size)
        ]
        return np.hstack(
            [(starts % 3).astype(np.uint8)[:, None], head, *sample_ranks, tail]
        )

    def merged_ranks(self, keys: np.ndarray) -> np.ndarray:
        """Rank each of the :meth:`merge_keys` by the number of smaller keys, merging the residue classes pairwise."""
        bounds = np.cumsum([1, 2 * self.width, self.name_width, self.name_width])
        residues = keys[:, 0].copy()
        doubled_ranks = np.zeros(len(keys), np.int64)
        for (left, right), (
            offset,
            left_rank_idx,
            right_rank_idx,
        ) in _RESIDUE_COMPARISONS.items():
            rows = np.append(
                left_rows := np.flatnonzero(residues == left),
                np.flatnonzero(residues == right),
            )
            _, head, *ranks, tail = np.split(keys.take(rows, axis=0), bounds, axis=1)
            sample_ranks = np.vstack(
                [
                    ranks[left_rank_idx][: len(left_rows)],
                    ranks[right_rank_idx][len(left_rows) :],
                ]
            )
            pair_ranks = byte_ranks(
                np.hstack([head[:, : offset * self.width], sample_ranks, tail])
            )
            # Each suffix takes part in two merges, so smaller suffixes of its own residue class are counted twice.
            class_ranks = [
                sizes_to_offsets(np.bincount(side))[side]
                for side in np.split(pair_ranks, [len(left_rows)])
            ]
            doubled_ranks[rows] += 2 * pair_ranks - np.concatenate(class_ranks)
        return doubled_ranks // 2


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row in range(len(batch)):
            yield from batch.slice(row, 1).to_pylist()


@dataclass(frozen=True)
class _SampleSort:
    """Ranks keys across blocks. A rank is a bucket id followed by the key's dense rank within that bucket."""

    bucket_keys: int
    max_buckets: int

    @property
    def name_width(self) -> int:
        """The width of a rank in bytes."""
        return _RANK_BYTES + ((self.max_buckets - 1).bit_length() + 7) // 8

    def _splitters(
        self, blocks: DataFrame, key_fn: Callable, rank_fn: Ranking
    ) -> list[np.ndarray]:
        def sample_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in _iter_blocks(batches):
                keys = key_fn(block)
                random_values = np.random.default_rng(block["block"]).random(len(keys))
                sampled = keys[random_values * self.bucket_keys < _SAMPLES_PER_BUCKET]
                yield pa.record_batch(
                    {"key": to_binary_array(sampled, np.arange(len(sampled) + 1))}
                )

        if self.max_buckets == 1 or not len(
            sample := blocks.mapInArrow(sample_keys, "key binary").toArrow()
        ):
            return []
        keys = to_byte_buffer(sample["key"])[0].reshape(len(sample), -1)
        distinct_keys = keys[_dense_rank_groups(rank_fn(keys))[1]]
        step = max(
            _SAMPLES_PER_BUCKET, math.ceil(len(distinct_keys) / self.max_buckets)
        )
        return [distinct_keys[step::step].copy()]

    def ranked(
        self, blocks: DataFrame, key_fn: Callable, rank_fn: Ranking, target: DataFrame
    ) -> DataFrame:
        """Add to each row of ``target`` the ``ranks`` of its block's keys and a ``repeated`` flag byte per key.

        Keys are deduplicated per block before the shuffle, so frequent keys do not skew a bucket. The mapping
        from keys to their groups is sent as a metadata message of width 0, which passes unchanged through
        a random bucket and sorts ahead of the responses.
        """
        splitters = self._splitters(blocks, key_fn, rank_fn)
        rank_width = self.name_width

        def partition_keys(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _iter_blocks(batches):
                keys = key_fn(block)
                ranks, splitter_ranks = np.split(
                    rank_fn(np.vstack([keys, *splitters])), [len(keys)]
                )
                groups, first_idx = _dense_rank_groups(ranks)
                buckets = np.searchsorted(splitter_ranks, ranks[first_idx])
                starts = np.flatnonzero(run_starts(buckets))
                meta = to_binary_array(groups.astype("<u4"), [0, len(groups)])
                meta_bucket = np.random.default_rng(block["block"]).integers(
                    len(splitter_ranks) + 1
                )
                yield pa.record_batch(
                    {
                        "block": np.full(len(starts) + 1, block["block"]),
                        "bucket": np.append(meta_bucket, buckets[starts]),
                        "width": np.append(0, np.full(len(starts), keys.shape[1])),
                        "data": pa.concat_arrays(
                            [
                                meta,
                                to_binary_array(
                                    keys[first_idx], np.append(starts, len(first_idx))
                                ),
                            ]
                        ),
                    }
                )

        def rank_bucket(messages: pa.Table) -> pa.Table:
            meta = messages.filter(pc.field("width") == 0)
            messages = messages.filter(pc.field("width") > 0)
            if not len(messages := messages.sort_by("block")):
                return meta
            bucket = messages["bucket"][0].as_py()
            width = messages["width"][0].as_py()
            data, offsets = to_byte_buffer(messages["data"])
            groups, first_idx = _dense_rank_groups(rank_fn(data.reshape(-1, width)))
            if len(first_idx) >> 8 * _RANK_BYTES:
                raise RuntimeError(
                    f"a bucket has {len(first_idx)} distinct keys, more than its ranks can tell apart"
                )
            is_duplicate = first_idx[groups] != np.arange(len(groups))
            responses = (
                (bucket << 8 * _RANK_BYTES | groups) << 8 | is_duplicate
            ).astype(">i8")
            packed = to_binary_array(
                responses.view(np.uint8).reshape(-1, 8)[:, -rank_width - 1 :],
                offsets // width,
            )
            return pa.concat_tables(
                [meta, messages.drop_columns("data").append_column("data", packed)]
            )

        def attach_ranks(row: pa.Table, messages: pa.Table) -> pa.Table:
            data, offsets = to_byte_buffer(
                messages.sort_by([("width", "ascending"), ("bucket", "ascending")])[
                    "data"
                ]
            )
            groups, first_idx = _dense_rank_groups(
                np.frombuffer(data[: offsets[1]], "<u4")
            )
            responses = data[offsets[1] :].reshape(-1, rank_width + 1)
            is_duplicate = np.ones(len(groups), np.uint8)
            is_duplicate[first_idx] = responses[:, -1]
            row = row.append_column(
                "ranks",
                to_binary_array(
                    responses[:, :-1].take(groups, axis=0), [0, len(groups)]
                ),
            )
            return row.append_column(
                "repeated", to_binary_array(is_duplicate, [0, len(groups)])
            )

        schema = "block long, bucket long, width long, data binary"
        bucket_ranks = (
            blocks.mapInArrow(partition_keys, schema)
            .groupBy("bucket")
            .applyInArrow(rank_bucket, schema)
        )
        output_schema = (
            f"{target.schema.toNullable().toDDL()}, ranks binary, repeated binary"
        )
        return (
            target.groupBy("block")
            .cogroup(bucket_ranks.groupBy("block"))
            .applyInArrow(attach_ranks, output_schema)
        )


def _rank_triples(blocks: DataFrame, level: _Level, sorter: _SampleSort) -> DataFrame:
    """Build the next level's blocks, encoding each triple as its rank if that is shorter, or else as its raw bytes."""
    if level.below().width < 3 * level.width:
        ranked = sorter.ranked(
            blocks, level.triples, byte_ranks, blocks.drop("symbols")
        )
        return ranked.drop("repeated").withColumnRenamed("ranks", "symbols")

    def pack_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches):
            yield pa.RecordBatch.from_pylist(
                [block | {"symbols": level.triples(block).tobytes()}]
            )

    return blocks.mapInArrow(pack_triples, blocks.schema)


def _sort_level(
    blocks: DataFrame,
    level: _Level,
    sorter: _SampleSort,
    target: DataFrame,
    output_col: str,
) -> DataFrame:
    """Sort this level's selected suffixes and materialize ``target`` with ``output_col`` added."""
    with Scratch() as scratch:
        if level.depth <= _DIRECT_DEPTH:
            ranked = sorter.ranked(blocks, level.prefixes, byte_ranks, target)
        else:
            reduced_blocks = scratch.table(
                _rank_triples(blocks, level, sorter), LARGE_ROW_PARQUET_OPTIONS
            )
            with_sample_ranks = _sort_level(
                reduced_blocks, level.below(), sorter, blocks, "ranks"
            )
            scratch.release(reduced_blocks)
            ranked = sorter.ranked(
                with_sample_ranks, level.merge_keys, level.merged_ranks, target
            )
        return scratch.result(
            ranked.select(*target.columns, output_col), LARGE_ROW_PARQUET_OPTIONS
        )


def sort_suffixes(
    blocks: DataFrame, depth: int, n_bytes: int, keys_per_bucket: int, output_col: str
) -> DataFrame:
    """Sort selected suffixes of a block-partitioned text by their first ``depth`` bytes.

    Each row has a unique non-negative ``block`` id, its bytes in ``symbols``, their ``size``, and a packed
    bitmask ``wanted`` of the suffixes to sort. Each selected suffix must have ``depth`` bytes left in its
    block. The text has ``n_bytes`` in total, and a task sorts about ``keys_per_bucket`` suffixes at a time.

    Returns each row with ``symbols`` dropped and ``output_col`` added, which holds one value per selected
    suffix. It is either ``ranks``, fixed-width big-endian integers that preserve suffix order, or
    ``repeated``, a byte that is 1 if an equal suffix starts in a lower-numbered block or earlier in this one.
    """
    sorter = _SampleSort(keys_per_bucket, max(math.ceil(n_bytes / keys_per_bucket), 1))
    if sorter.max_buckets > MAX_BUCKETS:
        raise ValueError(
            f"{n_bytes} bytes need more than {MAX_BUCKETS} buckets of {keys_per_bucket} suffixes"
        )
    text_blocks = blocks.select("block", "size", "wanted", "symbols")
    return _sort_level(
        text_blocks,
        _Level(0, depth, 1, sorter.name_width),
        sorter,
        blocks.drop("symbols"),
        output_col,
    )
