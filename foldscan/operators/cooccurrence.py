"""Exact co-occurrence counts: the number of holders that two items share.

The input is distinct ``(holder, item)`` rows, and the counts are a sparse matrix product with map-side
aggregation. A skewed holder, one with very many items, would make the product quadratic. Skewed
holders are therefore excluded from the product wherever that loses no results, and are looked up
afterwards for the remaining candidate pairs only.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)

from foldscan.functions.columns import explode_symmetric_pair
from foldscan.operators.groups import skew_safe_join, top_per_group, with_group_totals
from foldscan.operators.rows import repartition_for_fanout
from foldscan.storage import (
    write_scratch_table,
    checkpoint_and_observe,
    checkpoint_rows,
)

PAIR_COLUMNS = ("item_a", "item_b")

# Holders with more items than this are treated as skewed. Affects performance only, never the result.
SKEW_THRESHOLD = 1024


def shared_holders(
    holder_items: DataFrame,
    min_shared: int,
    block_size: int = 128,
    giant_size: int = SKEW_THRESHOLD,
) -> DataFrame:
    """Return ``(item_a, item_b, n_shared)``, smaller item first, for pairs sharing at least ``min_shared`` holders.

    Each item's ``min_shared - 1`` largest skewed holders (those with more than ``giant_size`` items) are
    deferred to a later lookup. A qualifying pair shares more holders than are deferred, so it is still
    generated through its smallest shared holder.
    """
    with_size, max_size = checkpoint_and_observe(
        with_group_totals(holder_items, ["holder"], count("*").alias("size")),
        F.max("size"),
    )
    if (max_size or 0) <= giant_size:
        return _count_pairs_by_block(with_size, block_size).filter(
            col("n_shared") >= min_shared
        )

    is_skewed = col("size") > giant_size
    skewed = with_size.filter(is_skewed)
    deferred = checkpoint_rows(
        top_per_group(skewed, ["item"], [desc("size"), "holder"], min_shared - 1)
    )
    product_input = with_size.filter(~is_skewed).unionByName(
        skewed.join(deferred, ["holder", "item"], "left_anti")
    )
    partial_counts = write_scratch_table(
        _count_pairs_by_block(product_input, block_size)
    )

    candidates = skew_safe_join(
        partial_counts.select(
            *PAIR_COLUMNS, explode_symmetric_pair(*PAIR_COLUMNS, "item", "partner")
        ),
        deferred,
        ["item"],
    )
    confirmed = candidates.join(
        skewed.withColumnRenamed("item", "partner"), ["holder", "partner"], "left_semi"
    )
    return (
        partial_counts.union(
            confirmed.select(*PAIR_COLUMNS, "holder")
            .distinct()
            .select(*PAIR_COLUMNS, lit(1))
        )
        .groupBy(*PAIR_COLUMNS)
        .agg(F.sum("n_shared").alias("n_shared"))
        .filter(col("n_shared") >= min_shared)
    )


def _count_pairs_by_block(holder_items: DataFrame, block_size: int) -> DataFrame:
    """Count the holders of each item pair. A holder's items are hashed into blocks to keep each block pair small."""
    block_id = pmod(xxhash64("item"), ceil(col("size") / block_size))
    blocks = holder_items.groupBy("holder", "size", block_id.alias("block")).agg(
        collect_list("item").alias("items")
    )
    diagonal = blocks.select("holder", "block", "items", "block", "items")
    large_holder_blocks = blocks.filter(col("size") > block_size).drop("size")
    self_joined = large_holder_blocks.join(
        large_holder_blocks.toDF("holder", "other_block", "others"), "holder"
    )
    block_pairs = self_joined.filter(col("block") < col("other_block")).union(diagonal)
    return (
        repartition_for_fanout(block_pairs, "holder", "block", "other_block")
        .withColumn("item", explode("items"))
        .withColumn("other", explode("others"))
        .filter((col("block") != col("other_block")) | (col("item") < col("other")))
        .groupBy(
            least("item", "other").alias("item_a"),
            greatest("item", "other").alias("item_b"),
        )
        .agg(count("*").alias("n_shared"))
    )


def top_cooccurring_items(
    holder_items: DataFrame,
    partner_items: DataFrame,
    limit: int,
    skew_threshold: int = SKEW_THRESHOLD,
) -> DataFrame:
    """Return ``(item, partner, n_shared, place)`` for each item's top ``limit`` partners from ``partner_items``.

    Partners are ranked by shared holder count, with ties going to the smaller partner. Each item's largest
    skewed holder is deferred: partners shared only through that holder all tie at 1, so only its first
    ``limit`` partners need to be added as candidates.
    """
    partners = partner_items.withColumnRenamed("item", "partner")
    holder_sizes = partners.groupBy("holder").count()
    skewed_holders, n_skewed = checkpoint_and_observe(
        holder_sizes.filter(col("count") > skew_threshold), count("*")
    )
    if n_skewed:
        pair_counts = _count_skewed_pairs(holder_items, partners, skewed_holders, limit)
    else:
        pair_counts = (
            skew_safe_join(partners, holder_items, ["holder"])
            .groupBy("item", "partner")
            .agg(count("*").alias("n_shared"))
        )
    return top_per_group(pair_counts, ["item"], [desc("n_shared"), "partner"], limit)


def _count_skewed_pairs(
    holder_items: DataFrame, partners: DataFrame, skewed_holders: DataFrame, limit: int
) -> DataFrame:
    largest_holders = top_per_group(
        skew_safe_join(holder_items, skewed_holders, ["holder"]),
        ["item"],
        [desc("count"), "holder"],
        1,
    )
    deferred = checkpoint_rows(largest_holders.select("holder", "item"))
    skewed_partners = checkpoint_rows(
        skew_safe_join(partners, skewed_holders, ["holder"], "left_semi")
    )

    direct_pairs = skew_safe_join(
        partners,
        holder_items.join(deferred, ["holder", "item"], "left_anti"),
        ["holder"],
    )
    deferred_pairs = skew_safe_join(
        deferred,
        top_per_group(skewed_partners, ["holder"], ["partner"], limit),
        ["holder"],
    )
    candidates = (
        direct_pairs.select("item", "partner", lit(1).alias("n"))
        .union(deferred_pairs.select("item", "partner", lit(0)))
        .groupBy("item", "partner")
        .agg(F.sum("n").alias("n"))
    )
    confirmed = skew_safe_join(
        skew_safe_join(candidates, deferred, ["item"]),
        skewed_partners,
        ["holder", "partner"],
        "left_semi",
    )
    return (
        candidates.union(confirmed.select("item", "partner", lit(1)))
        .groupBy("item", "partner")
        .agg(F.sum("n").alias("n_shared"))
    )
