"""Find related clusters with different keys by edit distance, trigram similarity or member overlap."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    least,
    length,
    lit,
    sequence,
    size,
    struct,
    substring,
    xxhash64,
)

from foldscan.functions.columns import explode_symmetric_pair, most_frequent
from foldscan.operators.components import connected_components
from foldscan.operators.cooccurrence import PAIR_COLUMNS, shared_holders
from foldscan.operators.edit_distance import one_edit_pairs
from foldscan.operators.groups import skew_safe_join, top_per_group, with_group_totals
from foldscan.operators.rows import repartition_for_fanout, with_row_ids
from foldscan.operators.set_similarity import similar_sets
from foldscan.storage import write_scratch_table, checkpoint_rows
from foldscan.terms.clusters import (
    CLUSTER_KEYS,
    member_item_pairs,
    summarize_clusters,
    with_normalized_key,
)

# For shorter keys, a single edit too often produces another valid word.
MIN_TYPO_LENGTH = 5


def _counted_keys(terms: DataFrame) -> DataFrame:
    return with_row_ids(
        summarize_clusters(terms).select(*CLUSTER_KEYS, "n_rows"), "node"
    )


def typo_links(keys: DataFrame, min_length: int) -> DataFrame:
    """Return row pairs ``a`` and ``b`` from ``keys`` at edit distance 1. Each row must have a unique ``node``."""
    return one_edit_pairs(
        keys.filter(length("normalized") >= min_length), "type", "normalized", "node"
    )


def typo_pairs(terms: DataFrame, min_length: int = MIN_TYPO_LENGTH) -> DataFrame:
    """Return pairs of keys of the same type at edit distance 1, with the row count of each."""
    return typo_links(_counted_keys(terms), min_length).select(
        "a.type",
        col("a.normalized").alias("key_a"),
        col("b.normalized").alias("key_b"),
        col("a.n_rows").alias("n_a"),
        col("b.n_rows").alias("n_b"),
    )


def typo_groups(terms: DataFrame, min_length: int = MIN_TYPO_LENGTH) -> DataFrame:
    """Return each key with the size and most frequent key (``head``) of its connected component of typos."""
    keys = _counted_keys(terms)
    edges = typo_links(keys, min_length).select("a.node", "b.node").toDF("a", "b")
    grouped_keys = with_group_totals(
        checkpoint_rows(keys.join(connected_components(edges, "a", "b"), "node")),
        ["component"],
        most_frequent("normalized", "n_rows").alias("head"),
        F.count("*").alias("group_keys"),
        F.sum("n_rows").alias("group_rows"),
    )
    return keys.join(
        grouped_keys.select("node", "head", "group_keys", "group_rows"), "node", "left"
    ).select(
        *CLUSTER_KEYS,
        coalesce("head", "normalized").alias("head"),
        coalesce("group_keys", lit(1)).alias("group_keys"),
        coalesce("group_rows", "n_rows").alias("group_rows"),
    )


def similar_names(terms: DataFrame, threshold: Fraction = Fraction(3, 4)) -> DataFrame:
    """Return all key pairs whose character trigram sets have a Jaccard similarity of at least ``threshold``."""
    key = col("normalized")
    keys = with_row_ids(
        with_normalized_key(terms).select(key).filter(length(key) >= 3).distinct(),
        "item",
    )
    # Keys are ASCII, so cast to binary to slice trigrams by byte offset without scanning the preceding text.
    trigrams = (
        repartition_for_fanout(keys.select("item", key.cast("binary")), "item")
        .withColumn("start", explode(sequence(lit(1), length(key) - 2)))
        .select("item", substring(key, col("start"), 3).cast("string").alias("token"))
    )
    pairs = similar_sets(trigrams, threshold)
    for side in "ab":
        pairs = skew_safe_join(pairs, keys.toDF(side, f"item_{side}"), [f"item_{side}"])
    return pairs.select(
        least("a", "b").alias("key_a"), greatest("a", "b").alias("key_b"), "similarity"
    )


def companion_skills(
    skills: DataFrame, min_shared: int = 3, count: int = 10
) -> DataFrame:
    """Return the top related keys for each skill key, ranked by the Jaccard similarity of their member sets.

    Keys with fewer than ``min_shared`` members cannot match and are filtered out first. Keys with identical
    member sets, detected by a 128-bit checksum, form one equivalence class. Only the first ``count + 1`` keys
    of a class can rank as related, so a pasted list of thousands of skills does not cause a pair explosion.
    """
    member_skills = checkpoint_rows(member_item_pairs(skills))
    checksum = struct(
        *[
            bit_xor(xxhash64(lit(seed), "holder")).alias(f"half_{seed}")
            for seed in (1, 2)
        ]
    )
    keys = member_skills.groupBy("item").agg(
        F.count("*").alias("size"), checksum.alias("members")
    )
    keys = write_scratch_table(keys.filter(col("size") >= min_shared))
    top_keys = top_per_group(keys, ["members"], ["item"], count + 1).groupBy(
        "members", "size"
    )
    classes = with_row_ids(
        top_keys.agg(F.min("item").alias("item"), collect_list("item").alias("firsts")),
        "class",
    )

    member_classes = skew_safe_join(
        member_skills, classes.select("item", "class"), ["item"]
    ).select("holder", col("class").alias("item"))
    class_pairs = shared_holders(member_classes, min_shared).select(
        explode_symmetric_pair(*PAIR_COLUMNS, "class", "other"), "n_shared"
    )
    pairs = class_pairs.union(
        classes.filter(size("firsts") > 1).select("class", "class", "size")
    )
    pairs = skew_safe_join(pairs, classes.select("class", "members", "size"), ["class"])
    pairs = skew_safe_join(
        pairs,
        classes.select("class", "size", "firsts").toDF("other", "other_size", "firsts"),
        ["other"],
    )

    jaccard = (
        col("n_shared") / (col("size") + col("other_size") - col("n_shared"))
    ).alias("jaccard")
    order_by = [desc("jaccard"), "related_key"]
    candidates = pairs.select(
        "members", explode("firsts").alias("related_key"), "n_shared", jaccard
    )
    top_matches = top_per_group(candidates, ["members"], order_by, count + 1).drop(
        "place"
    )
    related = skew_safe_join(
        keys.withColumnRenamed("item", "skill_key"), top_matches, ["members"]
    ).filter("skill_key <> related_key")
    return top_per_group(related, ["skill_key"], order_by, count).select(
        "skill_key", "place", "related_key", "n_shared", "jaccard"
    )
