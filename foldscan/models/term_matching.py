"""Learn from human-labelled pairs whether two terms refer to the same entity."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_position,
    array_union,
    col,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    log1p,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from foldscan.functions.columns import evaluate_once
from foldscan.functions.text import character_ngrams, fold, text_function, word_set_key
from foldscan.models.cross_fitting import out_of_fold_scores
from foldscan.operators.rows import repartition_for_fanout, with_column_once

# Distances up to this threshold use banded Levenshtein, which is linear in string length. Affects performance only.
_EDIT_DISTANCE_THRESHOLD = 64


def score_pairs(pairs: DataFrame, term_types: Sequence[str]) -> DataFrame:
    """Compute ``score``, the probability that the two terms of each pair refer to the same entity.

    The terms in each pair are sorted first, so features and fold assignment are independent of their
    order, and no pair is scored by a model trained on a label for the same two terms.
    """
    sorted_pairs = (
        repartition_for_fanout(pairs.dropna(subset=["term_a", "term_b"]), "pair_id")
        .withColumn("texts", sort_array(array("term_a", "term_b")))
        .withColumns(
            {
                "a": _normalized_forms(col("texts")[0]),
                "b": _normalized_forms(col("texts")[1]),
            }
        )
    )
    a, b = col("a"), col("b")
    distance = least(
        *[edit_distance(a[form], b[form]) for form in ("letters", "words")]
    )
    sorted_pairs = with_column_once(sorted_pairs, "edits", distance)
    features = [
        *_similarity_features(a, b, col("edits")),
        *[col("term_type").eqNullSafe(name) for name in term_types],
    ]
    feature_array = array(*[feature.cast("double") for feature in features])
    examples = sorted_pairs.select(
        "pair_id", "same", "texts", feature_array.alias("features")
    )
    scored = out_of_fold_scores(examples, "features", "same", unit=col("texts"))
    return scored.select(
        "pair_id", "same", "score", (col("score") >= 0.5).alias("predicted")
    )


def _normalized_forms(term: Column) -> Column:
    """Return a struct of the term's normalized ``letters`` in their original order and its sorted ``words``."""
    return struct(
        regexp_replace(fold(term), r"\(.*?\)|[^a-z0-9+#]", "").alias("letters"),
        text_function(word_set_key)(term).alias("words"),
    )


def edit_distance(left: Column, right: Column) -> Column:
    """Compute the Levenshtein distance. Above the threshold, the common prefix and suffix are stripped first."""

    def strip_prefix_and_reverse(texts: Column) -> Column:
        char_matches = zip_with(
            split(texts[0], ""), split(texts[1], ""), lambda x, y: x.eqNullSafe(y)
        )
        first_mismatch = array_position(char_matches, False).cast("int")
        return evaluate_once(
            first_mismatch,
            lambda start: transform(texts, lambda text: reverse(substr(text, start))),
        )

    stripped = evaluate_once(
        evaluate_once(array(left, right), strip_prefix_and_reverse),
        strip_prefix_and_reverse,
    )
    unbounded = evaluate_once(stripped, lambda texts: levenshtein(texts[0], texts[1]))
    return evaluate_once(
        levenshtein(left, right, _EDIT_DISTANCE_THRESHOLD),
        lambda bounded: when(bounded >= 0, bounded).otherwise(unbounded),
    )


def _similarity_features(a: Column, b: Column, distance: Column) -> list[Column]:
    letters_a, letters_b = a["letters"], b["letters"]
    words_a = split(a["words"], " ")
    words_b = split(b["words"], " ")
    max_length = greatest(length(letters_a), length(letters_b), lit(1))
    length_diff = F.abs(length(letters_a) - length(letters_b))

    def overlap_ratios(left: Column, right: Column) -> list[Column]:
        n_shared = size(array_intersect(left, right))
        return [
            n_shared / (size(array_union(left, right)) + 1),
            n_shared / (least(size(left), size(right)) + 1),
        ]

    return [
        *[distance <= threshold for threshold in (0, 1, 2, 3)],
        distance / max_length,
        log1p(distance),
        log1p(greatest(distance - length_diff, lit(0))),
        length_diff / max_length,
        *overlap_ratios(character_ngrams(letters_a, 1), character_ngrams(letters_b, 1)),
        *overlap_ratios(character_ngrams(letters_a, 3), character_ngrams(letters_b, 3)),
        *overlap_ratios(words_a, words_b),
        letters_a.startswith(letters_b) | letters_b.startswith(letters_a),
        sort_array(split(letters_a, "")) == sort_array(split(letters_b, "")),
        size(words_a) != size(words_b),
    ]
