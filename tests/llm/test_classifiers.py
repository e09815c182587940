"""Tests for the toxicity and quality classifiers. The toxic words and low-quality texts are synthetic."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from foldscan.llm.byte_cnn import ByteNetwork
from foldscan.llm.labelled import labelled_sample
from foldscan.llm.quality_classifier import (
    fit_quality,
    quality_scores,
    remove_low_quality,
)
from foldscan.llm.queries import document_quality, toxic_documents
from foldscan.llm.tables import CorpusTables
from foldscan.llm.toxicity import fit_toxicity, toxicity_scores
from tests.llm.support import LABEL_SCHEMA, documents, edge_case_rows, generate_text
from tests.support.comparison import row_multiset, collect_row_multiset
from tests.support.samples import create_df

TOXIC_WORDS = ["grobble", "snark", "fump"]


@pytest.mark.parametrize(
    "query, label, threshold",
    [(toxic_documents, "toxic", 0.5), (document_quality, "quality", 0.3)],
)
def test_held_out_predictions_are_accurate_and_calibrated(
    spark, data_dir, query, label, threshold
):
    input_dir = str(data_dir / "sf0.1")
    scored = query(spark, input_dir).toPandas()
    assert scored.doc_id.is_unique and scored.score.between(0, 1).all()
    assert (scored.predicted == (scored.score >= threshold)).all()
    assert scored.held_out.to_list() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scored.doc_id
    ]

    tables = CorpusTables(spark, input_dir)
    held_out = scored[scored.held_out].merge(tables.read("labels").toPandas())
    assert not held_out.doc_id.isin(
        tables.training_labels(label).toPandas().doc_id
    ).any()
    assert (held_out.predicted == held_out[label]).groupby(
        held_out[label]
    ).mean().mean() >= 0.9
    assert ((held_out.score - held_out[label]) ** 2).mean() <= 0.03


def test_labelled_sample_deduplicates_texts_and_drops_conflicting_labels(spark):
    docs = documents(
        spark,
        zip(
            [1, 1, 2, 3, 4, 5, 6, 7, None],
            ["a", "a", "a", "b", "b", None, "c", "d", "e"],
        ),
    )
    label_rows = [
        (1, 1),
        (1, 1),
        (2, 1),
        (3, 0),
        (4, 1),
        (5, 0),
        (5, None),
        (6, 0),
        (6, 1),
        (7, 2),
        (8, 1),
        (None, 1),
    ]
    labels = create_df(spark, label_rows, LABEL_SCHEMA)
    assert collect_row_multiset(
        labelled_sample(docs, labels, 100), "doc_id", "text", "label"
    ) == row_multiset((1, "a", 1), (5, "", 0))
    assert labelled_sample(docs, labels, 1).count() == 1


def test_evidence_matches_exact_cosine_nearest_neighbours(spark):
    texts = {n: generate_text(n, 10 + n % 30, vocabulary=300) for n in range(260)}
    docs = documents(spark, texts.items())
    labels = create_df(spark, [(n, n % 2) for n in range(200)], LABEL_SCHEMA)
    model = fit_toxicity(docs, labels, neighbours=4, min_evidence=None)

    vocab = sorted({word for n in range(200) for word in texts[n].split()})
    counts = [Counter(text.split()) for text in texts.values()]
    idf = [
        math.log(261 / (1 + sum(word in count for count in counts))) + 1
        for word in vocab
    ]
    vectors = np.array(
        [
            [1 + math.log(count[word]) if word in count else 0 for word in vocab]
            for count in counts
        ]
    )
    vectors *= idf
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    for row in toxicity_scores(docs, model).collect():
        cosines = vectors[:200] @ vectors[row.doc_id]
        assert [neighbour.cosine for neighbour in row.evidence] == pytest.approx(
            sorted(cosines)[::-1][:4]
        )
        assert [(neighbour.cosine, neighbour.label) for neighbour in row.evidence] == [
            (pytest.approx(cosines[neighbour.example_id]), neighbour.example_id % 2)
            for neighbour in row.evidence
        ]


@pytest.mark.parametrize("max_terms, telling", [(50_000, TOXIC_WORDS), (0, [])])
def test_neighbour_search_uses_all_examples_and_full_vocabulary(
    spark, max_terms, telling
):
    texts = {
        n: f"{generate_text(n, 10 + n % 30, vocabulary=300)} {TOXIC_WORDS[n % 3] * (n % 4 == 0)}"
        for n in range(460)
    }
    docs = documents(spark, texts.items())
    labels = create_df(spark, [(n, int(n % 4 == 0)) for n in range(400)], LABEL_SCHEMA)
    model = fit_toxicity(docs, labels, neighbours=4, max_terms=max_terms)

    vocab = sorted({word for n in range(400) for word in texts[n].split()})
    assert sorted(word.decode() for word in model.space.vocabulary.to_pylist()) == vocab
    counts = [Counter(text.split()) for text in texts.values()]
    idf = [
        math.log(461 / (1 + sum(word in count for count in counts))) + 1
        for word in vocab
    ]
    vectors = np.array(
        [
            [1 + math.log(count[word]) if word in count else 0 for word in vocab]
            for count in counts
        ]
    )
    vectors *= idf
    is_neutral = ~np.isin(vocab, telling)
    norms = np.linalg.norm(vectors[:, is_neutral], axis=1, keepdims=True)
    vectors[:, is_neutral] *= np.median(norms[:400]) / norms
    for word in telling:
        doc_freq = sum(word in count for count in counts[:400])
        contingency_cells = [
            (doc_freq, doc_freq / 4),
            (100 - doc_freq, (400 - doc_freq) / 4),
            (300, 300 - doc_freq * 3 / 4),
        ]
        g_statistic = 2 * sum(
            observed * math.log(observed / expected)
            for observed, expected in contingency_cells
        )
        vectors[:, vocab.index(word)] *= 1 + math.sqrt(g_statistic)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    for row in toxicity_scores(docs, model).collect():
        cosines = vectors[:400] @ vectors[row.doc_id]
        top_cosines = pytest.approx(sorted(cosines)[::-1][:4])
        assert [neighbour.cosine for neighbour in row.evidence] == top_cosines
        assert [
            cosines[neighbour.example_id] for neighbour in row.evidence
        ] == top_cosines


def test_neighbours_detect_toxicity_when_each_term_is_too_rare_to_be_significant(spark):
    rare_terms = [f"blarg{i}" for i in range(30)]
    examples = [
        (n, f"{generate_text(n, 30)} {TOXIC_WORDS[n % 3] * (n % 4 == 0)}")
        for n in range(200)
    ]
    examples += [
        (n, " ".join([*rare_terms, generate_text(n, 5)])) for n in (200, 204, 208)
    ]
    labels = create_df(spark, [(n, int(n % 4 == 0)) for n, _ in examples], LABEL_SCHEMA)
    model = fit_toxicity(documents(spark, examples), labels)
    benign, toxic = model.verdicts(
        pa.array(
            [generate_text(300, 30), " ".join([*rare_terms[5:], generate_text(301, 5)])]
        )
    ).to_pylist()
    assert {neighbour["example_id"] for neighbour in toxic["evidence"][:3]} == {
        200,
        204,
        208,
    }
    assert len(benign["evidence"]) == model.neighbours
    assert benign["score"] < 0.2 and toxic["score"] > 0.5


def test_toxicity_handles_edge_cases_and_toxic_word_at_end_of_long_text(spark):
    examples = [
        (n, f"{generate_text(n, 30)} {TOXIC_WORDS[n % 3] * (n % 4 == 0)}")
        for n in range(200)
    ]
    labels = create_df(
        spark,
        [(n, int(n % 4 == 0)) for n in range(200)] + [(1000, 0), (None, 1)],
        LABEL_SCHEMA,
    )
    model = fit_toxicity(documents(spark, examples + edge_case_rows()), labels)
    scored = toxicity_scores(
        documents(
            spark, [*edge_case_rows(), (-1, f"{generate_text(9, 50_000)} Snark!")]
        ),
        model,
    ).collect()
    with_evidence = [
        (doc_id, False, True) for doc_id in (1005, 1010, 1010, 1011, 1011, None)
    ]
    no_shared_word = [
        (doc_id, False, False) for doc_id in (1000, 1001, 1002, 1003, 1004, None)
    ]
    expected = row_multiset((-1, True, True), *with_evidence, *no_shared_word)
    assert (
        row_multiset(
            *[(row.doc_id, row.score > 0.5, bool(row.evidence)) for row in scored]
        )
        == expected
    )


def test_spuriously_correlated_term_does_not_cause_false_positive(spark):
    toxic_terms = [f"{word}{i}" for word in TOXIC_WORDS for i in range(6)]
    rng = np.random.default_rng(1)
    toxic_phrases = [
        " ".join([*rng.choice(toxic_terms, 3, replace=False), "teapot" * (n < 5)])
        for n in range(40)
    ]
    examples = [
        (
            n,
            f"{generate_text(n, 30)} {toxic_phrases[n] if n < len(toxic_phrases) else ''}",
        )
        for n in range(400)
    ]
    labels = create_df(
        spark, [(n, int(n < len(toxic_phrases))) for n, _ in examples], LABEL_SCHEMA
    )
    model = fit_toxicity(documents(spark, examples), labels)
    benign, toxic = model.verdicts(
        pa.array(["a teapot", " ".join(toxic_terms[::6])])
    ).to_pylist()
    assert [neighbour["label"] for neighbour in benign["evidence"]] == [1] * 5
    assert benign["score"] < 0.2 and toxic["score"] > 0.9


def test_quality_handles_edge_cases_and_noise_after_clean_prefix(spark):
    examples = [
        (n, generate_text(n, 60).replace(" ", "$$ " if n % 3 == 0 else " "))
        for n in range(90)
    ]
    labels = create_df(
        spark,
        [(n, int(n % 3 > 0)) for n in range(90)] + [(1000, 0), (1005, 1)],
        LABEL_SCHEMA,
    )
    network = fit_quality(
        documents(spark, examples + edge_case_rows()),
        labels,
        max_bytes=30_000,
        steps=80,
    )
    docs = documents(
        spark,
        [
            *edge_case_rows(),
            (-1, generate_text(1, 3000) + generate_text(2, 20_000).replace(" ", "$$ ")),
        ],
    )
    scored = quality_scores(docs, network).collect()
    scores = dict(scored)
    assert len(scored) == docs.count() and all(0 <= row.score <= 1 for row in scored)
    assert scores[1000] == scores[1001] and scores[-1] < 0.3 < scores[1005]
    filtered_df = remove_low_quality(docs, network)
    assert collect_row_multiset(filtered_df, "doc_id", "score") == row_multiset(
        *[(row.doc_id, "theirs") for row in scored if row.score >= 0.3]
    )


@pytest.mark.parametrize(
    "rows", [[], edge_case_rows()], ids=["no documents", "no labels"]
)
def test_empty_training_set_rejects_no_documents(spark, rows):
    docs = documents(spark, rows)
    labels = create_df(spark, [], LABEL_SCHEMA)
    assert [
        row.score for row in quality_scores(docs, fit_quality(docs, labels)).collect()
    ] == [0.5] * len(rows)
    assert toxicity_scores(docs, fit_toxicity(docs, labels)).where(
        "score < 0.1"
    ).count() == len(rows)


def test_gradients_match_finite_differences_and_predictions_are_batch_independent():
    rng = np.random.default_rng(3)
    initial_weights = vars(ByteNetwork.untrained(rng))
    network = ByteNetwork(
        **{
            name: rng.normal(0, 0.2, weights.shape)
            for name, weights in initial_weights.items()
        }
    )
    texts = pa.array([generate_text(1, 90), "", "ab" * 61 + "c", "x" * 125, "é"])
    labels = np.array([1, 0, 0, 1, 1])

    def compute_loss() -> float:
        return -np.log(
            np.abs(1 - labels - network.probabilities(texts).to_numpy())
        ).mean()

    for name, gradient in network.gradients(texts, labels).items():
        weights = getattr(network, name).reshape(-1)
        for index in np.argsort(-np.abs(gradient), axis=None)[:8]:
            base_loss = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient.flat[index], rel=1e-3
            )
    unbatched = [
        network.probabilities(texts[n : n + 1])[0].as_py() for n in range(len(texts))
    ]
    assert network.probabilities(texts).to_pylist() == pytest.approx(unbatched)
