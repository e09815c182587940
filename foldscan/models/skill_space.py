"""Learn skill embeddings and occupation clusters from skill co-occurrence across members.

Both are trained on the executors from all member-skill pairs, including rare skills, at a cost linear
in the number of pairs. Members and skills are identified by 64-bit hashes during training.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    lit,
    sequence,
    sqrt,
    transform,
    xxhash64,
    zeroifnull,
)

from foldscan.functions.columns import most_frequent
from foldscan.operators.communities import find_communities
from foldscan.operators.groups import skew_safe_join, with_group_totals
from foldscan.operators.vectors import gram_matrix, times_matrix, vector_sum
from foldscan.storage import Scratch, write_scratch_table
from foldscan.terms.clusters import member_item_pairs

# Added to each member's skill count and each skill's member count, so that short skill lists
# and rare skills, which carry the least signal, do not dominate after normalization.
_MEMBER_DAMPING = 4
_SKILL_DAMPING = 10

# Components with at least this fraction of the largest singular value get equal weight; weaker ones, mostly noise,
# get far less. Weighting by singular value would let the popularity component pull the largest occupations together.
_FULL_STRENGTH = 0.6


def _encode_skills(skills: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return hashed ``(holder, item)`` pairs and a lookup from ``item`` to ``skill_key`` and ``n_members``."""
    member_skills = write_scratch_table(member_item_pairs(skills))
    skill_lookup = (
        member_skills.groupBy("item")
        .count()
        .select(xxhash64("item"), "*")
        .toDF("item", "skill_key", "n_members")
    )
    return (
        member_skills.select(
            *[xxhash64(name).alias(name) for name in ("holder", "item")]
        ),
        skill_lookup,
    )


def embed_skills(
    skills: DataFrame, dimensions: int = 32, iterations: int = 5
) -> DataFrame:
    """Return ``(skill_key, n_members, embedding)`` for every skill cluster; compare embeddings by dot product.

    The components are the leading singular vectors of the normalized member-skill matrix, computed by block
    power iteration with random initialization. Only a ``dimensions`` x ``dimensions`` matrix is collected to
    the driver. Embeddings have unit length, or are all zeros for skills that never co-occur with another.
    """
    edges, skill_lookup = _encode_skills(skills)
    with Scratch() as scratch:
        multi_skill_edges = with_group_totals(
            edges, ["holder"], count("*").alias("size")
        ).filter(col("size") > 1)
        scale = (1 / sqrt(count("*") + _SKILL_DAMPING)).alias("scale")
        weight = (col("scale") / sqrt(col("size") + _MEMBER_DAMPING)).alias("weight")
        matrix = scratch.table(
            with_group_totals(multi_skill_edges, ["item"], scale).select(
                "holder", "item", weight
            )
        )

        def multiply(vectors: DataFrame, join_key: str, group_key: str) -> DataFrame:
            return (
                skew_safe_join(matrix, vectors, [join_key])
                .groupBy(group_key)
                .agg(vector_sum("vector", "weight", dimensions))
            )

        initial_vector = transform(
            sequence(lit(1), lit(dimensions)),
            lambda dim: xxhash64("item", dim) / 2.0**63,
        )
        vectors, weights = matrix.select("item").distinct().withColumn(
            "vector", initial_vector
        ), np.eye(dimensions)
        basis = vectors
        for _ in range(iterations):
            vectors = scratch.table(
                multiply(multiply(basis, "item", "holder"), "holder", "item")
            )
            to_basis, weights = _principal_axes(
                gram_matrix(vectors, "vector", dimensions)
            )
            basis = vectors.withColumn("vector", times_matrix("vector", to_basis))
        unit_vectors = scratch.result(
            vectors.withColumn(
                "vector", times_matrix("vector", weights, unit_length=True)
            )
        )
    embedding = coalesce("vector", array_repeat(lit(0.0), dimensions)).cast(
        "array<float>"
    )
    return skill_lookup.join(unit_vectors, "item", "left").select(
        "skill_key", "n_members", embedding.alias("embedding")
    )


def _principal_axes(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the matrix that orthonormalizes vectors with this Gram matrix, and a component-weighted copy.

    Components are sorted by descending eigenvalue. For reproducibility, each eigenvector's sign is chosen
    so that its largest-magnitude entry is positive.
    """
    eigvals, eigvecs = (part[..., ::-1] for part in np.linalg.eigh(gram))
    eigvecs = eigvecs * np.sign(
        eigvecs[np.abs(eigvecs).argmax(axis=0), np.arange(len(eigvals))]
    )
    is_nonzero = eigvals > 1e-10 * eigvals[0]
    singular_values = np.sqrt(np.where(is_nonzero, eigvals, 1))
    to_basis = eigvecs * is_nonzero / singular_values
    return (
        to_basis,
        to_basis
        * np.minimum(singular_values / singular_values[0] / _FULL_STRENGTH, 1) ** 4,
    )


def group_into_occupations(skills: DataFrame) -> DataFrame:
    """Assign each skill cluster an occupation (``trade``), named after the most common of its ``trade_skills`` skills.

    Occupations are the communities of the member-skill graph; their number is inferred from the data.
    ``affinity`` is the fraction of a skill's members who belong to its occupation. A skill that never
    co-occurs with another forms its own occupation, with affinity 0.
    """
    edges, skill_lookup = _encode_skills(skills)
    assignments = skill_lookup.join(find_communities(edges), "item", "left")
    assignments = assignments.withColumn("community", coalesce("community", "item"))
    name = most_frequent("skill_key", "n_members").alias("trade")
    size = count("*").alias("trade_skills")
    occupations = with_group_totals(assignments, ["community"], name, size)
    return occupations.select(
        "skill_key",
        "n_members",
        "trade",
        "trade_skills",
        zeroifnull("affinity").alias("affinity"),
    )
