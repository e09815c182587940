"""Reports on the data quality of the term files and the effect of clustering."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    length,
    lit,
)

from foldscan.functions.columns import most_frequent, sum_if
from foldscan.functions.text import is_ascii, lost_letters, text_function, trim_padding
from foldscan.operators.groups import skew_safe_join
from foldscan.sources.term_files import TermFiles
from foldscan.terms.clusters import (
    CLUSTER_KEYS,
    count_members,
    count_spellings,
    drop_empty_keys,
    with_normalized_key,
)


def profile_term_files(files: TermFiles) -> DataFrame:
    """Compute size and data quality metrics for each term type. Types with no rows get zeros."""
    terms = files.merged()
    term = col("term")
    trimmed = trim_padding(term)
    quality_metrics = (
        count_spellings(terms, count_distinct("id").alias("n_holders"))
        .groupBy("type")
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum(col("n") - col("n_holders")).alias("n_repeated"),
            count("*").alias("n_spellings"),
            sum_if(trimmed == "", "n").alias("n_blank"),
            sum_if((trimmed != "") & (trimmed != term), "n").alias("n_padded"),
            sum_if(~is_ascii(term), "n").alias("n_non_ascii"),
            sum_if(col("normalized") == "", "n").alias("n_empty_key"),
            F.max(length(term)).alias("max_length"),
        )
    )
    member_counts = terms.groupBy("type").agg(count_distinct("id").alias("n_members"))
    types = files.spark.range(1, numPartitions=1).select(
        explode(lit(files.types)).alias("type")
    )
    size_columns = ["n_rows", "n_repeated", "n_members", "n_spellings"]
    return (
        types.join(quality_metrics.join(member_counts, "type"), "type", "left")
        .select(
            "type",
            *size_columns,
            "n_blank",
            "n_padded",
            "n_non_ascii",
            "n_empty_key",
            "max_length",
        )
        .fillna(0)
    )


def fold_losses(terms: DataFrame) -> DataFrame:
    """For each type and letter dropped by ASCII folding, count affected spellings, rows and empty-key rows."""
    find_lost_letters = text_function(lost_letters, "array<string>")
    return (
        count_spellings(terms.filter(~is_ascii(col("term"))))
        .withColumn("letter", explode(find_lost_letters(col("term"))))
        .groupBy("type", "letter", F.ascii("letter").alias("code_point"))
        .agg(
            count("*").alias("n_spellings"),
            F.sum("n").alias("n_rows"),
            sum_if(col("normalized") == "", "n").alias("n_emptied"),
        )
    )


def ambiguous_keys(terms: DataFrame, types: Sequence[str]) -> DataFrame:
    """Return keys that occur under multiple types, with member counts per type and the most common type."""
    return (
        count_members(terms)
        .groupBy("normalized")
        .agg(
            *[
                sum_if(col("type") == term_type, "n_members").alias(f"n_{term_type}")
                for term_type in types
            ],
            most_frequent("type", "n_members").alias("main_type"),
            (F.max("n_members") / F.sum("n_members")).alias("main_share"),
            count("*").alias("_types"),
        )
        .filter(col("_types") > 1)
        .drop("_types")
    )


def reach_gain(terms: DataFrame) -> DataFrame:
    """Compare, per type, how many members a search matches by cluster and by exact spelling.

    The means are taken over distinct ``(id, term)`` entries. All entries of a spelling have the same
    reach, so each spelling is weighted by its entry count.
    """
    spellings = drop_empty_keys(
        count_spellings(terms, count_distinct("id").alias("exact_reach"))
    )
    exact_reach = col("exact_reach")
    cluster_reach = col("n_members")

    def weighted_mean(reach: Column) -> Column:
        return F.sum(exact_reach.cast("double") * reach) / F.sum(exact_reach)

    return (
        skew_safe_join(spellings, count_members(terms), CLUSTER_KEYS)
        .groupBy("type")
        .agg(
            F.sum(exact_reach).alias("n_entries"),
            sum_if(cluster_reach > exact_reach, "exact_reach").alias("n_improved"),
            count_if((cluster_reach > exact_reach) & (exact_reach == 1)).alias(
                "n_rescued"
            ),
            weighted_mean(exact_reach).alias("mean_exact_reach"),
            weighted_mean(cluster_reach).alias("mean_cluster_reach"),
        )
        .withColumn("gain", col("mean_cluster_reach") / col("mean_exact_reach"))
    )


def approx_frequent_keys(
    terms: DataFrame, min_share: float, tolerance: float
) -> DataFrame:
    """Find keys with at least ``min_share`` of their type's rows, using a fixed-size frequent-items sketch.

    There are no false negatives, and any false positive is within ``tolerance`` of the threshold. Each task
    emits one sketch per type, which avoids counting or shuffling the full vocabulary.
    """
    if not 0 < tolerance < min_share:
        raise ValueError("the tolerance must lie between 0 and the least share")
    # With m counters, the error is at most 3.5 / m of the rows. Choose m to bound it at half the tolerance.
    n_counters = math.ceil(7 / tolerance)
    n_candidates = min(math.ceil(1 / (min_share - tolerance)), n_counters)
    top_k = call_function(
        "approx_top_k", col("normalized"), lit(n_candidates), lit(n_counters)
    )
    return (
        drop_empty_keys(with_normalized_key(terms))
        .groupBy("type")
        .agg(top_k.alias("top"), count("*").alias("n_total"))
        .select("type", inline("top").alias("normalized", "n_estimate"), "n_total")
        .filter(col("n_estimate") >= col("n_total") * (min_share - tolerance / 2))
    )
