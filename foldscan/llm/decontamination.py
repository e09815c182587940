"""Detect benchmark items in training documents using n-gram retrieval, passage verification and BM25 scoring.

The items are indexed and each window of the corpus is a query, so the corpus is scanned once per
index and never shuffled. Retrieval skips an item only if no passage can satisfy the leak rule.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    ceil,
    col,
    concat,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    struct,
    xxhash64,
)

from foldscan.llm.arrays import (
    to_byte_buffer,
    sizes_to_offsets,
    offsets_to_row_indices,
    ranges,
    row_slices,
)
from foldscan.llm.block_max import BlockMaxIndex, Vectors
from foldscan.llm.corpus import CHUNK_BYTES, apply_text_udf, text_or_empty
from foldscan.llm.words import split_words
from foldscan.operators.rows import with_column_once
from foldscan.storage import Scratch

# Maximum words per scored part of an item. Passages overlap by this much, so any part fits within one passage.
PART_WORDS = 32
PASSAGE_STRIDE = 96

# BM25 term frequency saturation and length normalization parameters.
K1, B = 1.2, 0.75

_NGRAM_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_LEAK_FIELDS = {
    "item_id": pa.int64(),
    "extent": pa.string(),
    "bm25_share": pa.float64(),
    "question_overlap": pa.float64(),
    "answer_overlap": pa.float64(),
    "passage_start": pa.int64(),
}
_LEAKS_SCHEMA = (
    "array<struct<item_id: long, extent: string, bm25_share: double, "
    "question_overlap: double, answer_overlap: double, passage_start: long>>"
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds that determine whether a passage leaks a benchmark item.

    An item word matches if it belongs to an n-gram of ``gram_words`` words that also occurs in or near
    the passage. A question or answer is present if at least the fraction ``overlap`` of its words match.
    If both are present, the passage is always a leak. Partial matches need ``min_words`` matched words,
    since a short answer or a common phrase is not evidence of contamination.
    """

    gram_words: int = 4
    overlap: float = 0.6
    min_words: int = 12

    def extent(self, matched: list[int], sizes: list[int]) -> str | None:
        """Classify a leak from the matched and total word counts of the question and answer, or return None."""
        has_question, has_answer = (
            n_matched >= self.overlap * size for n_matched, size in zip(matched, sizes)
        )
        if has_question and has_answer:
            return "item"
        if sum(matched) < self.min_words:
            return None
        return (
            "question"
            if has_question and sizes[0]
            else "answer" if has_answer and sizes[1] else "excerpt"
        )

    def fewest_words(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum matched words for a leak, given one row of question and answer lengths per item."""
        return np.maximum(
            np.minimum(np.ceil(self.overlap * sizes).sum(axis=1), self.min_words), 1
        )


class ItemWords(NamedTuple):
    """Tokenized items: word ids of interleaved questions and answers, and term frequencies per item part."""

    vocabulary: pa.BinaryArray
    words: np.ndarray
    offsets: np.ndarray
    first_part: np.ndarray
    parts: Vectors

    @classmethod
    def of(cls, items: pa.Table) -> "ItemWords":
        """Tokenize a table with ``question`` and ``answer`` columns."""
        texts = pa.concat_arrays(
            [items[name].combine_chunks() for name in ("question", "answer")]
        )
        tokens = split_words(
            texts.take(np.arange(2 * len(items)).reshape(2, -1).T.reshape(-1))
        )
        # Sort so that a part's weights are summed in the same order regardless of the other items.
        vocabulary = pc.unique(tokens.words).sort()
        word_ids = tokens.ids(vocabulary)

        bounds = tokens.offsets[::2]
        item = offsets_to_row_indices(bounds)
        sizes = np.diff(bounds)
        first_part = sizes_to_offsets(-(-sizes // PART_WORDS))
        part = (
            first_part[item]
            + (np.arange(len(item)) - bounds[item])
            * np.diff(first_part)[item]
            // sizes[item]
        )
        return cls(
            vocabulary,
            word_ids,
            tokens.offsets,
            first_part,
            Vectors.counted(part, word_ids, first_part[-1]),
        )

    def holders(self) -> np.ndarray:
        """Return each term's document frequency: the number of parts that contain it."""
        return np.bincount(self.parts.terms)


class BenchmarkStats(NamedTuple):
    """Benchmark-wide BM25 statistics: part count, word count and the number of parts containing each term."""

    n_parts: int
    n_words: int
    terms: pa.BinaryArray
    holders: np.ndarray


class NgramIndex:
    """Retrieves every passage that could satisfy a rule, given word ids of interleaved questions and answers.

    An n-gram is ``gram_words`` consecutive words of a question or answer, or the whole field if it is shorter.
    Its weight is the maximum number of words it can match divided by the minimum needed to leak its item, so
    the weights of any leak sum to at least one. N-grams are compared by hash; collisions only add candidates.
    """

    def __init__(self, word_ids: np.ndarray, offsets: np.ndarray, rule: LeakRule):
        field_idx = offsets_to_row_indices(offsets)
        sizes = np.diff(offsets)
        widths = np.minimum(sizes, rule.gram_words)[field_idx]
        positions = np.flatnonzero(
            np.arange(len(word_ids)) + widths <= offsets[field_idx + 1]
        )
        item_idx = field_idx[positions] // 2
        widths = widths[positions]
        self._widths = np.unique(widths)
        self._item_words = np.diff(offsets[::2])
        hashes = np.zeros(len(positions), np.uint64)
        for width in self._widths:
            hashes[widths == width] = _hash_ngrams(
                word_ids, positions[widths == width], width
            )
        self._hashes, ngrams = np.unique(hashes, return_inverse=True)

        coverage = Vectors.counted(
            np.repeat(item_idx, widths),
            np.repeat(ngrams, widths),
            len(self._item_words),
        )
        min_matches = rule.fewest_words(sizes.reshape(-1, 2))[
            offsets_to_row_indices(coverage.offsets)
        ]
        self._items = coverage._replace(
            weights=np.minimum(coverage.weights / min_matches, 1)
        )
        self._index = BlockMaxIndex(self._items, len(self._hashes), block_size=16)

    def candidates(
        self, word_ids: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, list[int]]]:
        """Yield each text and item that share enough n-grams, with the start offsets of passages near the matches."""
        positions, ngrams = self._find(word_ids)
        texts = np.searchsorted(offsets, positions, "right") - 1
        positions = positions - offsets[texts]
        pairs = self._pairs(texts, positions, ngrams, np.diff(offsets))
        order = np.argsort(keys := texts << 32 | ngrams)
        keys, positions = keys[order], positions[order]
        for text, item in pairs:
            lookup_keys = (
                text << 32
                | self._items.terms[
                    self._items.offsets[item] : self._items.offsets[item + 1]
                ]
            )
            first = np.searchsorted(keys, lookup_keys)
            last = np.searchsorted(keys, lookup_keys, "right")
            hits = np.sort(positions[ranges(first, last - first)])
            margin = self._item_words[item]
            min_start = (
                max(hits[0] - margin - PART_WORDS, 0) // PASSAGE_STRIDE * PASSAGE_STRIDE
            )
            starts = np.arange(
                min_start,
                min(hits[-1] + margin + 1, offsets[text + 1] - offsets[text]),
                PASSAGE_STRIDE,
            )
            first, last = np.searchsorted(
                hits, [starts - margin, starts + PASSAGE_STRIDE + PART_WORDS + margin]
            )
            yield text, item, starts[first < last].tolist()

    def _pairs(
        self,
        texts: np.ndarray,
        positions: np.ndarray,
        ngrams: np.ndarray,
        sizes: np.ndarray,
    ) -> np.ndarray:
        """Return the (text, item) pairs whose shared n-grams reach the weight threshold in one window of the text."""
        # Windows overlap by the maximum length of a passage plus its context, so any leak fits within one window.
        step = PASSAGE_STRIDE + PART_WORDS + 2 * self._item_words.max(initial=0)
        window_offsets = sizes_to_offsets(-(-sizes // step))
        windows = window_offsets[texts] + positions // step
        in_overlap = positions >= step
        windows = np.append(windows, windows[in_overlap] - 1)
        ngrams = np.append(ngrams, ngrams[in_overlap])
        counts = Vectors.counted(windows, ngrams, window_offsets[-1])
        windows, items, _ = self._index.above(
            counts._replace(weights=np.ones(len(counts.terms))), 1
        )
        return np.unique(
            np.column_stack([offsets_to_row_indices(window_offsets)[windows], items]),
            axis=0,
        )

    def _find(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and ids of all occurrences of indexed n-grams."""
        oov_cumsum = sizes_to_offsets(word_ids < 0)
        matches = [(word_ids[:0], word_ids[:0])]
        for width in self._widths:
            positions = np.flatnonzero(oov_cumsum[width:] == oov_cumsum[:-width])
            hashes = _hash_ngrams(word_ids, positions, width)
            ngrams = np.searchsorted(self._hashes[:-1], hashes)
            is_indexed = self._hashes[ngrams] == hashes
            matches.append((positions[is_indexed], ngrams[is_indexed]))
        return tuple(map(np.concatenate, zip(*matches)))


class BenchmarkIndex:
    """A leak detection index over a table with ``item_id``, ``question`` and ``answer`` columns.

    Only the rule determines what counts as a leak. The reported ``bm25_share`` is the maximum, over the
    item's parts, of the passage's BM25 score divided by the part's score against itself. If the table is
    a subset of a benchmark, ``stats`` describes the full benchmark and must cover the table's terms.
    """

    def __init__(
        self, items: pa.Table, rule: LeakRule, stats: BenchmarkStats | None = None
    ):
        self._rule = rule
        self._item_ids = items["item_id"].to_pylist()
        tokenized = ItemWords.of(items)
        self._vocabulary, self._words, self._offsets, self._first_part, parts = (
            tokenized
        )
        stats = stats or BenchmarkStats(
            parts.n_rows,
            len(tokenized.words),
            tokenized.vocabulary,
            tokenized.holders(),
        )
        doc_freqs = stats.holders[
            pc.index_in(tokenized.vocabulary, stats.terms).to_numpy()
        ]
        self._parts = bm25_shares(parts, doc_freqs, stats.n_parts, stats.n_words)
        self._grams = NgramIndex(self._words, self._offsets, rule)

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return, for each text, the best verified match of every item it leaks."""
        tokens = split_words(texts)
        word_ids = tokens.ids(self._vocabulary)
        best_matches = [{} for _ in range(len(texts))]
        for text, item, starts in self._grams.candidates(word_ids, tokens.offsets):
            text_words = word_ids[tokens.offsets[text] : tokens.offsets[text + 1]]
            for start in starts:
                matched, sizes = self._overlap(item, text_words, start)
                if not (extent := self._rule.extent(matched, sizes)):
                    continue
                bm25_share = self._share(
                    item, text_words[start : start + PASSAGE_STRIDE + PART_WORDS]
                )
                if (rank_key := (sum(matched), bm25_share, -start)) > best_matches[
                    text
                ].get(item, [()])[0]:
                    overlaps = [
                        n_matched / size if size else None
                        for n_matched, size in zip(matched, sizes)
                    ]
                    best_matches[text][item] = rank_key, (
                        self._item_ids[item],
                        extent,
                        bm25_share,
                        *overlaps,
                        start,
                    )
        leaks = [
            [matches[item][1] for item in sorted(matches)] for matches in best_matches
        ]
        return pa.array(leaks, pa.list_(pa.struct(_LEAK_FIELDS)))

    def _share(self, item: int, passage: np.ndarray) -> float:
        """Return the passage's highest normalized BM25 score over the item's parts."""
        bounds = self._parts.offsets[
            self._first_part[item] : self._first_part[item + 1] + 1
        ]
        terms = self._parts.terms[bounds[0] : bounds[-1]]
        weights = self._parts.weights[bounds[0] : bounds[-1]]
        in_passage = (terms[:, None] == passage).any(axis=1)
        return (
            np.add.reduceat(weights * in_passage, bounds[:-1] - bounds[0])
            .max()
            .round(12)
        )

    def _overlap(
        self, item: int, word_ids: np.ndarray, start: int
    ) -> tuple[list[int], list[int]]:
        """Count the matched and total words of the item's question and answer near the passage at ``start``."""
        first, middle, end = self._offsets[2 * item : 2 * item + 3]
        fields = self._words[first:middle].tolist(), self._words[middle:end].tolist()
        context = word_ids[
            max(start - (end - first), 0) : start
            + PASSAGE_STRIDE
            + PART_WORDS
            + end
            - first
        ].tolist()
        return [
            _count_matched_words(field, context, self._rule.gram_words)
            for field in fields
        ], list(map(len, fields))


def bm25_shares(
    term_freqs: Vectors, doc_freqs: np.ndarray, n_rows: int, n_words: int
) -> Vectors:
    """Compute BM25 term weights, normalized by each row's score against itself.

    The full collection has ``n_rows`` rows and ``n_words`` words, and ``doc_freqs[term]`` of its rows
    contain a given term. Stop words (terms in more than 5% of rows and in more than ten rows) are
    dropped from every row that has at least three other terms.
    """
    row_idx = offsets_to_row_indices(term_freqs.offsets)
    doc_freqs = doc_freqs[term_freqs.terms]
    relative_lengths = (
        np.bincount(row_idx, term_freqs.weights)[row_idx] * n_rows / max(n_words, 1)
    )
    idf = np.log1p((n_rows - doc_freqs + 0.5) / (doc_freqs + 0.5))
    weights = (
        idf
        * term_freqs.weights
        * (K1 + 1)
        / (term_freqs.weights + K1 * (1 - B + B * relative_lengths))
    )
    is_informative = doc_freqs <= max(n_rows / 20, 10)
    keep_mask = is_informative | (np.bincount(row_idx, is_informative)[row_idx] < 3)
    offsets = sizes_to_offsets(
        np.bincount(row_idx[keep_mask], minlength=term_freqs.n_rows)
    )
    return Vectors(offsets, term_freqs.terms[keep_mask], weights[keep_mask]).normalized(
        1
    )


def _hash_ngrams(word_ids: np.ndarray, positions: np.ndarray, width: int) -> np.ndarray:
    hashes = np.ones(len(positions), np.uint64)
    for shift in range(width):
        hashes = hashes * _NGRAM_HASH_MULTIPLIER + word_ids[positions + shift].view(
            np.uint64
        )
    return hashes


def _count_matched_words(
    target_words: list[int], context_words: list[int], ngram_size: int
) -> int:
    size = min(ngram_size, len(target_words))
    context_ngrams = set(zip(*[context_words[shift:] for shift in range(size)]))
    ngrams = zip(*[target_words[shift:] for shift in range(size)])
    return len(
        {
            start + shift
            for start, ngram in enumerate(ngrams)
            if ngram in context_ngrams
            for shift in range(size)
        }
    )


def _term_counts(items: DataFrame) -> DataFrame:
    """Aggregate the document frequency (``holders``) and total occurrences (``uses``) of each ``term``.

    ``parts`` counts each part under its smallest term only, so the column sums to the number of parts.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(
                to_byte_buffer(batch["question"])[1]
                + to_byte_buffer(batch["answer"])[1],
                CHUNK_BYTES,
            ):
                chunk = ItemWords.of(pa.table(batch[rows]))
                parts = np.bincount(
                    chunk.parts.terms[chunk.parts.offsets[:-1]],
                    minlength=len(chunk.vocabulary),
                )
                yield pa.record_batch(
                    {
                        "term": chunk.vocabulary,
                        "holders": chunk.holders(),
                        "uses": np.bincount(chunk.words),
                        "parts": parts,
                    }
                )

    partial_counts = items.mapInArrow(
        count_terms, "term binary, holders long, uses long, parts long"
    )
    return partial_counts.groupBy("term").agg(
        *[F.sum(name).alias(name) for name in ("holders", "uses", "parts")]
    )


def as_completions(items: DataFrame) -> DataFrame:
    """Split each item's ``text`` into a question (the first half of the words) and an answer (the rest)."""
    words = regexp_extract_all(text_or_empty(), lit(r"\S+"), 0)
    midpoint = ceil(F.size(words) / 2).cast("int")
    question = F.slice(words, 1, midpoint)
    answer = F.slice(words, midpoint + 1, midpoint)
    return items.select(
        "item_id", array_join(question, " "), array_join(answer, " ")
    ).toDF("item_id", "question", "answer")


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    index_bytes: int = 16 << 20,
) -> DataFrame:
    """Return each row of ``docs`` as a ``document`` struct, with the benchmark ``leaks`` found in its text.

    ``items`` has ``item_id``, ``question`` and ``answer`` columns. Its size is measured first, and if it
    exceeds ``index_bytes`` the items are sharded across several indexes, each requiring one corpus scan.
    In that case term statistics are precomputed over all items, so scores match those of a single index.

    Case and punctuation are ignored. A null text, question or answer is treated as empty. An empty text
    has no leaks, an empty question or answer need not match (its overlap is null), and an item without
    words matches nothing. Items are deduplicated. Rows are checked independently, so duplicate rows and
    null ids do not affect matching. Every passage of a long text is searched, and ties go to the earliest
    match. Other columns are preserved inside ``document``. Empty ``docs`` yields no rows, and empty
    ``items`` yields no leaks.
    """
    text_cols = [text_or_empty(name).alias(name) for name in ("question", "answer")]
    items = items.select(col("item_id").cast("long"), *text_cols).distinct()
    total_bytes = items.agg(
        F.sum(octet_length("question") + octet_length("answer") + 8)
    ).first()[0]
    n_shards = max(math.ceil((total_bytes or 0) / index_bytes), 1)
    documents = docs.select(struct("*").alias("document"))

    def build_leaks_column(
        shard: DataFrame, stats: BenchmarkStats | None = None
    ) -> Column:
        index = BenchmarkIndex(
            shard.toArrow().sort_by([(name, "ascending") for name in items.columns]),
            rule,
            stats,
        )
        return apply_text_udf(index.leaks, _LEAKS_SCHEMA, "document.text")

    if n_shards == 1:
        return with_column_once(documents, "leaks", build_leaks_column(items))
    with Scratch() as scratch:
        counts = scratch.table(_term_counts(items))
        n_parts, n_words = (
            total or 0 for total in counts.agg(F.sum("parts"), F.sum("uses")).first()
        )

        def find_shard_leaks(shard_id: int) -> Column:
            shard = items.filter(
                pmod(xxhash64(*items.columns), lit(n_shards)) == shard_id
            )
            terms, doc_freqs = (
                counts.join(_term_counts(shard), "term", "semi")
                .select("term", "holders")
                .toArrow()
            )
            return build_leaks_column(
                shard,
                BenchmarkStats(
                    n_parts, n_words, terms.combine_chunks(), doc_freqs.to_numpy()
                ),
            )

        result = scratch.table(
            with_column_once(documents, "leaks", find_shard_leaks(0))
        )
        for shard_id in range(1, n_shards):
            merged = result.withColumn(
                "leaks", array_sort(concat("leaks", find_shard_leaks(shard_id)))
            )
            previous, result = result, (
                scratch.table if shard_id < n_shards - 1 else scratch.result
            )(merged)
            scratch.release(previous)
        return result


def remove_contaminated(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return the rows of ``docs`` in which :func:`find_leaks` detects no leaks."""
    return (
        find_leaks(docs, items, rule).filter(F.size("leaks") == 0).select("document.*")
    )
