"""k-nearest-neighbour toxicity scoring, with the nearest labelled examples returned as evidence.

Texts are compared by exact cosine similarity of TF-IDF vectors over the examples' full vocabulary.
Plain TF-IDF matches on topic rather than tone, so discriminative terms (those associated with the
label by a likelihood-ratio test) are boosted according to the strength of that association.
"""

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, log, when

from foldscan.llm.arrays import sizes_to_offsets, offsets_to_row_indices
from foldscan.llm.block_max import NearestIndex, Vectors
from foldscan.llm.corpus import split_batches, apply_text_udf, select_texts
from foldscan.llm.labelled import labelled_sample
from foldscan.llm.words import split_words
from foldscan.storage import Scratch

# Prior slope and intercept for mapping a vote to log-odds, before calibration on the examples.
_PRIOR_CALIBRATION = (8.0, -4.0)

# Minimum toxic to non-toxic frequency ratio of a discriminative term. In large samples even stop words differ significantly.
_MIN_LIFT = 3

# Weight of the non-toxic pseudo-vote for a text whose similarities depend on a single term.
_SMOOTHING_STRENGTH = 8

_PREDICTION_SCHEMA = "struct<score: double, evidence: array<struct<example_id: long, cosine: double, label: int>>>"


@dataclass(frozen=True)
class TermSpace:
    """TF-IDF vocabulary and its inverse document frequencies (``rarity``).

    Discriminative terms come first in the vocabulary, and ``evidence`` holds their G statistics.
    """

    vocabulary: pa.BinaryArray
    rarity: np.ndarray
    evidence: np.ndarray
    usual_length: float = 1.0

    def telling(self, vectors: Vectors) -> np.ndarray:
        """Return a boolean mask of the discriminative terms in ``vectors``."""
        return vectors.terms < len(self.evidence)

    def _tf_idf(self, counts: Vectors) -> np.ndarray:
        return (1 + np.log(counts.weights, dtype=float)) * self.rarity[counts.terms]

    def plain_lengths(self, counts: Vectors) -> np.ndarray:
        """Return the L2 norm of each text's TF-IDF vector, excluding discriminative terms."""
        squares = self._tf_idf(counts) ** 2 * ~self.telling(counts)
        return np.sqrt(
            np.bincount(offsets_to_row_indices(counts.offsets), squares, counts.n_rows)
        )

    def weighted(self, counts: Vectors) -> Vectors:
        """Return L2-normalized TF-IDF vectors with sublinear TF and discriminative terms boosted by G statistic.

        Each text's other terms are rescaled to norm ``usual_length`` so that long texts do not dilute toxic terms.
        """
        scales = np.repeat(
            self.usual_length / np.maximum(self.plain_lengths(counts), 1),
            np.diff(counts.offsets),
        )
        is_discriminative = self.telling(counts)
        scales[is_discriminative] = 1 + np.sqrt(
            self.evidence[counts.terms[is_discriminative]]
        )
        return counts._replace(weights=self._tf_idf(counts) * scales).normalized(2)

    def vectors(self, texts: pa.Array) -> Vectors:
        """Convert texts to :meth:`weighted` TF-IDF vectors."""
        return self.weighted(_term_counts(texts, self.vocabulary))


class ToxicityModel:
    """Calibrated k-NN classifier backed by a block-max index of labelled examples.

    The index is built lazily on the first search, because the term counts are much cheaper to send to executors.
    """

    def __init__(
        self,
        space: TermSpace,
        counts: Vectors,
        ids: np.ndarray,
        labels: np.ndarray,
        neighbours: int,
    ):
        self.space, self.neighbours = space, neighbours
        self.slope, self.intercept = _PRIOR_CALIBRATION
        # Sort examples by their first term to tighten the index's per-block bounds.
        row_indices = np.flatnonzero(np.diff(counts.offsets))
        row_indices = row_indices[
            np.argsort(counts.terms[counts.offsets[row_indices]], kind="stable")
        ]
        self._counts = counts.take(row_indices)
        self._index = None
        self._ids = np.append(ids[row_indices], 0)
        self._labels = np.append(labels[row_indices], 0).astype(np.int32)

    def _nearest(self, queries: Vectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        if self._index is None:
            self._index = NearestIndex(
                self.space.weighted(self._counts),
                len(self.space.vocabulary),
                block_size=64,
            )
        return self._index.nearest(queries, k)

    def _votes(
        self, queries: Vectors, neighbour_indices: np.ndarray, similarities: np.ndarray
    ) -> np.ndarray:
        """Return each query's fraction of toxic neighbours, weighted by cosine similarity.

        A non-toxic pseudo-vote smooths the result so that a few distant examples cannot produce a high score.
        Its weight is larger for texts with fewer discriminative terms, because a high similarity based on one
        term is often spurious. For texts with no discriminative terms, all terms are counted instead.
        """
        n_discriminative = np.bincount(
            offsets_to_row_indices(queries.offsets),
            self.space.telling(queries),
            queries.n_rows,
        )
        smoothing = _SMOOTHING_STRENGTH / np.where(
            n_discriminative > 0,
            n_discriminative,
            np.maximum(np.diff(queries.offsets), 1),
        )
        return (similarities * self._labels[neighbour_indices]).sum(axis=1) / (
            similarities.sum(axis=1) + smoothing
        )

    def left_out_votes(self, texts: pa.Array, ids: np.ndarray) -> np.ndarray:
        """Return leave-one-out votes for the examples with the given texts and ids."""
        vectors = self.space.vectors(texts)
        neighbour_indices, similarities = self._nearest(vectors, self.neighbours + 1)
        same_id = self._ids[neighbour_indices] == ids[:, None]
        non_self_positions = np.argsort(
            same_id & (same_id.cumsum(axis=1) == 1), kind="stable"
        )[:, :-1]
        return self._votes(
            vectors,
            *[
                np.take_along_axis(values, non_self_positions, 1)
                for values in (neighbour_indices, similarities)
            ],
        )

    def verdicts(self, texts: pa.Array) -> pa.StructArray:
        """Predict each text's ``score`` and return its neighbours as ``evidence``, nearest first."""
        vectors = self.space.vectors(texts)
        neighbour_indices, similarities = self._nearest(vectors, self.neighbours)
        scores = _sigmoid(
            self.slope * self._votes(vectors, neighbour_indices, similarities)
            + self.intercept
        )
        is_valid = neighbour_indices >= 0
        fields = {
            "example_id": self._ids[neighbour_indices[is_valid]],
            "cosine": similarities[is_valid],
            "label": self._labels[neighbour_indices[is_valid]],
        }
        neighbour_structs = pa.StructArray.from_arrays(
            list(fields.values()), list(fields)
        )
        evidence = pa.ListArray.from_arrays(
            sizes_to_offsets(is_valid.sum(axis=1)), neighbour_structs
        )
        return pa.StructArray.from_arrays([scores, evidence], ["score", "evidence"])


def _broadcast_model(
    spark: SparkSession, model: ToxicityModel
) -> Callable[[], ToxicityModel]:
    """Broadcast the model and return a loader. Each Python worker caches the model and its index across tasks."""
    # Use cloudpickle because a plain broadcast omits the model's code, which may not be installed on executors.
    broadcast = spark.sparkContext.broadcast(
        {"packed": zlib.compress(cloudpickle.dumps(model), 1)}
    )

    def load_model() -> ToxicityModel:
        if "model" not in broadcast.value:
            broadcast.value["model"] = cloudpickle.loads(
                zlib.decompress(broadcast.value["packed"])
            )
        return broadcast.value["model"]

    return load_model


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _platt_scaling(votes: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept of a logistic regression of labels on votes, weakly regularized towards the prior."""
    features = np.stack([votes, np.ones(len(votes))], axis=1)
    prior = np.array(_PRIOR_CALIBRATION)
    l2_penalty = 0.2
    coefficients = prior.copy()
    for _ in range(50):
        probabilities = _sigmoid(features @ coefficients)
        gradient = features.T @ (probabilities - labels) + l2_penalty * (
            coefficients - prior
        )
        step = np.linalg.solve(
            (features.T * probabilities * (1 - probabilities)) @ features
            + l2_penalty * np.eye(2),
            gradient,
        )
        coefficients -= step / max(np.abs(step).max(), 1)
    return coefficients


def _term_counts(texts: pa.Array, vocabulary: pa.BinaryArray) -> Vectors:
    tokenized = split_words(texts)
    # index_in rebuilds its hash table on every call, so hash the batch's much smaller word set and probe with the vocabulary.
    encoded = tokenized.words.dictionary_encode()
    dictionary_indices = pc.index_in(vocabulary, encoded.dictionary)
    word_to_term = np.full(len(encoded.dictionary), -1)
    word_to_term[dictionary_indices.drop_null().to_numpy()] = pc.indices_nonzero(
        dictionary_indices.is_valid()
    ).to_numpy()
    terms = word_to_term[encoded.indices.to_numpy()]
    in_vocab_positions = np.flatnonzero(terms >= 0)
    return Vectors.counted(
        np.searchsorted(tokenized.offsets, in_vocab_positions, "right") - 1,
        terms[in_vocab_positions],
        len(texts),
    )


def _vocabulary(
    examples: DataFrame, min_evidence: float | None
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return the examples' full vocabulary and the G statistics of its discriminative terms.

    A term is discriminative if it is much more frequent in toxic examples and the difference is significant.
    These terms come first, by descending G statistic, followed by the rest by descending document frequency.
    """

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            tokenized = split_words(batch["text"])
            encoded = tokenized.words.dictionary_encode()
            counts = Vectors.counted(
                offsets_to_row_indices(tokenized.offsets),
                encoded.indices.to_numpy(),
                len(batch),
            )
            toxic_freq = np.bincount(
                counts.terms,
                batch["label"].to_numpy()[offsets_to_row_indices(counts.offsets)],
            ).astype(np.int64)
            yield pa.record_batch(
                {
                    "word": encoded.dictionary,
                    "holders": np.bincount(counts.terms),
                    "toxic": toxic_freq,
                }
            )

    def log_likelihood(successes: Column, trials: Column) -> Column:
        parts = [
            when(count > 0, count * log(count / trials)).otherwise(0.0)
            for count in (successes, trials - successes)
        ]
        return parts[0] + parts[1]

    n_examples, n_toxic = map(
        lit, examples.agg(F.count("*"), count_if(col("label") == 1)).first()
    )
    partial_counts = examples.select("text", "label").mapInArrow(
        count_doc_frequencies, "word binary, holders long, toxic long"
    )
    word_stats = partial_counts.groupBy("word").agg(
        F.sum("holders").alias("holders"), F.sum("toxic").alias("toxic")
    )
    doc_freq = col("holders")
    toxic_freq = col("toxic")
    alt_log_likelihood = log_likelihood(toxic_freq, doc_freq) + log_likelihood(
        n_toxic - toxic_freq, n_examples - doc_freq
    )
    word_stats = word_stats.withColumn(
        "evidence", 2 * (alt_log_likelihood - log_likelihood(n_toxic, n_examples))
    )
    meets_min_lift = (
        toxic_freq * (n_examples - n_toxic)
        >= _MIN_LIFT * (doc_freq - toxic_freq) * n_toxic
    )
    is_discriminative = (
        lit(False)
        if min_evidence is None
        else meets_min_lift & (col("evidence") >= min_evidence)
    )
    sort_key = when(is_discriminative, F.abs("evidence")).otherwise(doc_freq)
    ranked = word_stats.select(
        "word", is_discriminative.alias("telling"), sort_key.alias("rank")
    ).toArrow()
    ranked = ranked.sort_by(
        [("telling", "descending"), ("rank", "descending"), ("word", "ascending")]
    )
    return (
        ranked["word"].combine_chunks(),
        ranked["rank"].filter(ranked["telling"]).to_numpy(),
    )


def _compute_idf(docs: DataFrame, vocabulary: pa.BinaryArray) -> np.ndarray:
    """Compute each term's smoothed inverse document frequency over the full corpus."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_freq = np.zeros(len(vocabulary), np.int64)
        for batch in split_batches(batches, "text"):
            np.add.at(doc_freq, _term_counts(batch["text"], vocabulary).terms, 1)
        terms = np.flatnonzero(doc_freq)
        yield pa.record_batch({"term": terms, "holders": doc_freq[terms]})

    partial_counts = (
        select_texts(docs)
        .select("text")
        .mapInArrow(count_doc_frequencies, "term long, holders long")
    )
    totals = (
        partial_counts.groupBy("term").agg(F.sum("holders").alias("holders")).toArrow()
    )
    doc_freq = np.bincount(
        totals["term"].to_numpy(), totals["holders"].to_numpy(), len(vocabulary)
    )
    return np.log((docs.count() + 1) / (doc_freq + 1)) + 1


def _build_uncalibrated_model(
    examples: DataFrame, space: TermSpace, neighbours: int
) -> ToxicityModel:
    """Build an uncalibrated model, setting ``usual_length`` to the median of the examples' nonzero ``plain_lengths``."""

    def extract_features(texts: pa.Array) -> pa.Array:
        term_counts = _term_counts(texts, space.vocabulary)
        fields = [
            field.astype(np.int32) for field in (term_counts.terms, term_counts.weights)
        ]
        count_lists = pa.ListArray.from_arrays(
            term_counts.offsets, pa.StructArray.from_arrays(fields, ["term", "count"])
        )
        return pa.StructArray.from_arrays(
            [count_lists, space.plain_lengths(term_counts)], ["counts", "length"]
        )

    features = apply_text_udf(
        extract_features,
        "struct<counts: array<struct<term: int, count: int>>, length: double>",
    )
    sample = examples.withColumn("measured", features).select(
        "doc_id", "label", "draw", "measured.*"
    )
    sample = sample.toArrow().sort_by("draw")
    count_lists = sample["counts"].combine_chunks()
    norms = sample["length"].to_numpy()
    if norms.any():
        space = replace(space, usual_length=np.median(norms[norms > 0]))
    terms, frequencies = (field.to_numpy() for field in count_lists.flatten().flatten())
    counts = Vectors(
        sizes_to_offsets(count_lists.value_lengths().to_numpy()), terms, frequencies
    )
    return ToxicityModel(
        space,
        counts,
        sample["doc_id"].to_numpy(),
        sample["label"].to_numpy(),
        neighbours,
    )


def _fit_calibration(examples: DataFrame, model: ToxicityModel) -> np.ndarray:
    """Fit the Platt scaling slope and intercept on the examples' leave-one-out votes."""
    load_model = _broadcast_model(examples.sparkSession, model)

    def compute_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            votes = load_model().left_out_votes(
                batch["text"], batch["doc_id"].to_numpy()
            )
            yield pa.record_batch({"vote": votes, "label": batch["label"]})

    labelled_votes = examples.mapInArrow(
        compute_votes, "vote double, label int"
    ).toArrow()
    labelled_votes = labelled_votes.sort_by(
        [("vote", "ascending"), ("label", "ascending")]
    )
    return _platt_scaling(
        labelled_votes["vote"].to_numpy(), labelled_votes["label"].to_numpy()
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    neighbours: int = 15,
    min_evidence: float | None = 15.0,
    max_examples: int = 20_000,
    max_terms: int = 50_000,
) -> ToxicityModel:
    """Fit a model on a :func:`labelled_sample` of at most ``max_examples`` documents, where label 1 is toxic.

    The vocabulary includes every word in the examples. Up to ``max_terms`` discriminative terms are boosted,
    each with a G statistic of at least ``min_evidence`` (15 is a p-value of about 0.0001; None disables
    boosting). Document frequencies are computed over all of ``docs``. Scores are calibrated on the examples'
    leave-one-out votes. With no labels, all scores are low. Every Python worker holds the terms of all
    examples in memory.
    """
    with Scratch() as scratch:
        examples = scratch.table(labelled_sample(docs, labels, max_examples))
        vocabulary, g_statistics = _vocabulary(examples, min_evidence)
        space = TermSpace(
            vocabulary, _compute_idf(docs, vocabulary), g_statistics[:max_terms]
        )
        model = _build_uncalibrated_model(examples, space, neighbours)
        model.slope, model.intercept = _fit_calibration(examples, model)
    return model


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, toxicity probability (``score``) and nearest examples (``evidence``).

    A text that is null, empty or shares no words with the examples has no evidence and is scored as if all
    neighbours were non-toxic. Ties between examples are broken deterministically. Rows are scored
    independently, so duplicate rows and null ids are preserved. Long texts are not truncated, and other
    columns are ignored. Empty input produces empty output.
    """
    load_model = _broadcast_model(docs.sparkSession, model)
    prediction = apply_text_udf(
        lambda texts: load_model().verdicts(texts), _PREDICTION_SCHEMA
    ).alias("verdict")
    return select_texts(docs).select("doc_id", prediction).select("doc_id", "verdict.*")
