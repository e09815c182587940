"""Predict a term's type from its normalized key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_position,
    bool_or,
    col,
    concat,
    element_at,
    exp,
    explode,
    greatest,
    length,
    lit,
    log,
    rpad,
    size,
    when,
)

from foldscan.functions.text import character_ngrams
from foldscan.operators.groups import skew_safe_join
from foldscan.operators.rows import repartition_for_fanout, with_row_ids
from foldscan.storage import write_scratch_table
from foldscan.terms.clusters import drop_empty_keys, with_normalized_key


def predict_types(
    terms: DataFrame, term_types: Sequence[str], ngram_size: int = 4
) -> DataFrame:
    """Return each non-empty key with its predicted type and its ``actual_type``, if it has exactly one.

    The model is naive Bayes over character n-grams with uniform class priors. Since it consists of
    counts, each key's own contribution is subtracted at scoring time, which gives leave-one-out
    predictions from a single training pass.
    """
    observed_types = array(
        *[when(bool_or(col("type") == name), name) for name in term_types]
    )
    keys = with_row_ids(
        drop_empty_keys(with_normalized_key(terms))
        .groupBy("normalized")
        .agg(array_compact(observed_types).alias("types"))
        .select(
            "normalized", when(size("types") == 1, col("types")[0]).alias("actual_type")
        ),
        "key_id",
    )
    class_counts = dict(
        keys.select("actual_type").dropna().groupBy("actual_type").count().collect()
    )
    smoothing = len(term_types) / max(sum(class_counts.values()), 1)

    def has_type(name: str) -> Column:
        return col("actual_type").eqNullSafe(name).cast("int")

    def log_likelihood(index: int, name: str) -> Column:
        n_other_keys = greatest(class_counts.get(name, 0) - has_type(name), lit(1))
        return F.sum(
            log((col("uses")[index] - has_type(name)) / n_other_keys + smoothing)
        )

    padded_key = rpad(
        concat(lit("^"), "normalized"),
        greatest(length("normalized") + 2, lit(ngram_size)),
        "$",
    )
    ngrams = repartition_for_fanout(keys, "key_id").withColumn(
        "gram", explode(character_ngrams(padded_key, ngram_size))
    )
    ngram_counts = array(*[F.sum(has_type(name)) for name in term_types]).alias("uses")
    model = write_scratch_table(ngrams.groupBy("gram").agg(ngram_counts))
    scored = (
        skew_safe_join(ngrams, model, ["gram"])
        .groupBy("key_id")
        .agg(
            array(
                *[F.round(log_likelihood(*entry), 9) for entry in enumerate(term_types)]
            ).alias("evidence")
        )
    )
    # Overlapping n-grams count each character several times, so use the n-gram size as the softmax temperature.
    max_score = array_max("evidence")
    normalizer = aggregate(
        "evidence", lit(0.0), lambda acc, x: acc + exp((x - max_score) / ngram_size)
    )
    predicted = element_at(
        lit(list(term_types)), array_position("evidence", max_score).cast("int")
    )
    return keys.join(scored, "key_id").select(
        "normalized",
        "actual_type",
        predicted.alias("predicted_type"),
        (1 / normalizer).alias("confidence"),
    )
