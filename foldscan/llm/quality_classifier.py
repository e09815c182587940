"""Score the quality of full documents with a byte-level convolutional network."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length

from foldscan.llm.byte_cnn import ByteNetwork, train
from foldscan.llm.corpus import apply_text_udf, select_texts
from foldscan.llm.labelled import labelled_sample
from foldscan.storage import Scratch

# Set below 0.5 because dropping a good document costs more than keeping a borderline one.
MIN_QUALITY_SCORE = 0.3


def fit_quality(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_examples: int = 6_000,
    max_bytes: int = 32 << 20,
    steps: int = 400,
) -> ByteNetwork:
    """Train a quality classifier on a :func:`labelled_sample`, where label 1 means high quality.

    The sample is capped at ``max_examples`` untruncated texts and ``max_bytes`` in total. Training runs
    on the driver and is deterministic. With no labels, the model scores every text 0.5.
    """
    text_bytes = octet_length("text")
    with Scratch() as scratch:
        sample_df = scratch.table(
            labelled_sample(docs_df, labels_df, max_examples).filter(
                text_bytes <= max_bytes
            )
        )
        cumulative_df = sample_df.groupBy("draw").agg(
            F.sum(F.sum(text_bytes)).over(Window.orderBy("draw")).alias("so_far")
        )
        within_budget_df = broadcast(cumulative_df.filter(col("so_far") <= max_bytes))
        examples = sample_df.join(within_budget_df, "draw", "left_semi").toArrow()
    examples = examples.sort_by([("draw", "ascending"), ("text", "ascending")])
    return train(
        examples["text"].combine_chunks(), np.asarray(examples["label"]), steps
    )


def quality_scores(docs_df: DataFrame, model: ByteNetwork) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that its text is high quality.

    Texts are never truncated. Null text is treated as empty, which is encoded as one chunk of padding.
    Rows are scored independently, so duplicates and null IDs are preserved.
    Extra columns are ignored, and empty input gives empty output.
    """
    return select_texts(docs_df).select(
        "doc_id", apply_text_udf(model.probabilities, "double").alias("score")
    )


def remove_low_quality(
    docs_df: DataFrame, model: ByteNetwork, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Filter ``docs_df`` to rows whose :func:`quality_scores` are at least ``min_score``."""
    return docs_df.filter(apply_text_udf(model.probabilities, "double") >= min_score)
