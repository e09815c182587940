"""Plans over the term files and the edit feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from foldscan.functions.text import text_function, word_set_key
from foldscan.plans.tables import TERM_TYPES, Tables
from foldscan.storage import new_scratch_path
from foldscan.terms import (
    cluster_functions,
    clusters,
    criteria,
    edits,
    quality,
    search_data,
    similarity,
)
from foldscan.terms.live_index import LiveIndex, update_index


def criteria_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the term files, publish one search document per spelling, and read the index back.

    The index lets a search for any spelling match the whole cluster and display its preferred spelling.
    """
    index_path = new_scratch_path(spark, "index")
    criteria.build_index(spark, Tables(spark, folder).term_paths(), index_path)
    return criteria.read_index(spark, index_path)


def normalize_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return every row of the term files with its type and a case- and accent-insensitive key.

    The normalized key serves as the join key between member terms and other tables.
    """
    return clusters.with_normalized_key(Tables(spark, folder).terms())


def variant_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each spelling's count and share within its cluster.

    The shares show the margin by which the preferred spelling was chosen.
    """
    return clusters.spelling_shares(Tables(spark, folder).terms())


def preferred_first_reached(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the added terms, breaking ties by which spelling reached the highest count first.

    Under this rule a spelling stays preferred until another one exceeds its count.
    """
    additions_df = edits.deduplicated_additions(
        Tables(spark, folder).edits(), TERM_TYPES
    )
    return clusters.first_reached_documents(additions_df, *edits.EDIT_ORDER)


def criteria_custom_normalizer(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster with a Python normalizer that preserves non-Latin scripts and ignores punctuation and word order.

    Use this for markets where ASCII folding would drop some or all of a term's characters.
    """
    return clusters.search_documents(
        Tables(spark, folder).terms(), text_function(word_set_key)
    )


def cluster_group_function(spark: SparkSession, folder: str) -> DataFrame:
    """Apply a per-cluster function to find the spellings that cover 90% of each cluster's rows.

    These are the spellings worth curating; the rest are the cluster's long tail.
    """
    return cluster_functions.covering_spellings(
        Tables(spark, folder).terms(), percent=90
    )


def term_files_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the edits into the term files, and count the resulting rows per member and term.

    The merged files are the input to the next clustering run. Invalid edits are quarantined.
    """
    tables = Tables(spark, folder)
    scratch_dir = new_scratch_path(spark, "merged-terms")
    edits.merge_term_files(
        tables.term_files(),
        tables.edits(),
        f"{scratch_dir}/terms",
        f"{scratch_dir}/quarantine",
    )
    merged_df = edits.read_merged_terms(spark, f"{scratch_dir}/terms")
    return merged_df.groupBy(*edits.ENTRY_KEYS).agg(
        count("*").alias("n_rows"), F.max("edited_at").alias("edited_at")
    )


def criteria_index_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Index the term files, apply the edits to the stored index, and return the changed documents.

    Only the changed documents need to be sent to the search engine.
    """
    tables = Tables(spark, folder)
    index = LiveIndex(spark, new_scratch_path(spark, "live-index"))
    term_files = tables.term_files()
    index.load(term_files.merged())
    return update_index(index, term_files, tables.edits())


def preferred_spelling_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date ranges during which each added spelling was its cluster's preferred spelling.

    Use this to explain why a suggestion changed, or to find clusters whose preferred spelling changes often.
    """
    return edits.preference_history(
        edits.deduplicated_additions(Tables(spark, folder).edits(), TERM_TYPES)
    )


def term_source_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the term files and report row counts and data quality metrics.

    This catches a bad export before it reaches the index.
    """
    return quality.profile_term_files(Tables(spark, folder).term_files())


def fold_loss_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the letters that ASCII folding drops, and the terms left incomplete or empty as a result.

    The report shows whether a different normalizer is needed, and for which letters.
    """
    return quality.fold_losses(Tables(spark, folder).terms())


def cross_type_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Find normalized keys that occur under more than one term type.

    Each key is either ambiguous or was entered in the wrong field by a minority of members.
    """
    return quality.ambiguous_keys(Tables(spark, folder).terms(), TERM_TYPES)


def findability_gain(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how many more members a search finds by cluster than by exact spelling.

    This summarizes the benefit of the criteria job as one metric per type.
    """
    return quality.reach_gain(Tables(spark, folder).terms())


def approx_frequent_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Find the clusters with at least 0.5% of their type's rows, using bounded memory.

    This gives a quick view of the most frequent terms without shuffling the terms.
    """
    return quality.approx_frequent_keys(
        Tables(spark, folder).terms(), min_share=0.005, tolerance=0.001
    )


def canonical_member_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Write every member's terms in their preferred spellings, partitioned by type.

    Profiles and statistics can use these instead of the raw terms.
    """
    return search_data.export_canonical_terms(
        Tables(spark, folder).terms(), new_scratch_path(spark, "canonical-terms")
    )


def pasted_list_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Extract known terms that a member has entered only as part of a list pasted into a single field.

    Adding these terms to the profiles lets searches find those members.
    """
    return search_data.split_pasted_lists(Tables(spark, folder).terms(), min_items=3)


def member_search_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write one JSON search document per member.

    Each document lists the member's skills, locations and companies in their preferred spellings.
    """
    terms_df = Tables(spark, folder).terms()
    return search_data.export_member_documents(
        terms_df, TERM_TYPES, new_scratch_path(spark, "member-documents")
    )


def synonym_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Write each cluster's alternative spellings as synonyms of its preferred spelling.

    A search engine loads these for query expansion.
    """
    return search_data.export_synonyms(
        Tables(spark, folder).terms(), new_scratch_path(spark, "synonyms")
    )


def autocomplete_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five preferred spellings by member count for each prefix of up to four characters.

    Suggesting them discourages members from introducing new spelling variants.
    """
    return search_data.build_completions(
        Tables(spark, folder).terms(), longest_prefix=4, count=5
    )


def top_skills_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most common skills for each location.

    These are the facets shown for a search by location.
    """
    tables = Tables(spark, folder)
    return search_data.skill_facets(
        tables.terms("locations"), tables.terms("skills"), count=5
    )


def related_skills(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten co-occurring skills for each skill.

    These can be used to broaden a search that has few results.
    """
    return similarity.companion_skills(
        Tables(spark, folder).terms("skills"), min_shared=3, count=10
    )


def near_duplicate_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of clusters whose keys have an edit distance of one.

    ASCII folding cannot merge these, so they are candidates for a manual merge.
    """
    return similarity.typo_pairs(Tables(spark, folder).terms())


def fuzzy_term_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group clusters into connected components, linking keys with an edit distance of one.

    Each group is labelled with its most frequent key, which is most likely the intended one.
    """
    return similarity.typo_groups(Tables(spark, folder).terms())


def similar_company_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of company clusters with a trigram Jaccard similarity of at least 0.75.

    These are often the same company, with and without its legal suffix.
    """
    return similarity.similar_names(Tables(spark, folder).terms("companies"))
