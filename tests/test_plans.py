"""Every plan against its DuckDB statement, on awkward tables and on tables without rows."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from foldscan.plans import (
    migrations,
    migrations_sql,
    reports,
    reports_sql,
    stages,
    stages_sql,
    store,
    store_sql,
    streams,
    streams_sql,
    terms,
    terms_sql,
)
from foldscan.plans.catalog import all_plans
from tests.support.comparison import assert_matches_sql

REFERENCE_SQL = {
    terms.criteria_job: terms_sql.SEARCH_DOCUMENTS,
    terms.normalize_terms: terms_sql.KEYED_TERMS,
    terms.variant_counts: terms_sql.SPELLING_SHARES,
    terms.preferred_first_reached: terms_sql.FIRST_REACHED_DOCUMENTS,
    terms.cluster_group_function: terms_sql.COVERING_SPELLINGS,
    terms.term_files_merge: terms_sql.MERGED_TERMS,
    terms.criteria_index_upsert: terms_sql.CHANGED_DOCUMENTS,
    terms.preferred_spelling_history: terms_sql.PREFERENCE_HISTORY,
    terms.term_source_validation: terms_sql.TERM_FILE_PROFILE,
    terms.cross_type_terms: terms_sql.AMBIGUOUS_KEYS,
    terms.findability_gain: terms_sql.REACH_GAIN,
    terms.canonical_member_terms: terms_sql.CANONICAL_TERMS,
    terms.pasted_list_terms: terms_sql.PASTED_TERMS,
    terms.member_search_documents: terms_sql.MEMBER_DOCUMENTS,
    terms.synonym_lists: terms_sql.SYNONYMS,
    terms.autocomplete_suggestions: terms_sql.COMPLETIONS,
    terms.top_skills_by_location: terms_sql.SKILL_FACETS,
    terms.related_skills: terms_sql.RELATED_SKILLS,
    terms.near_duplicate_terms: terms_sql.TYPO_PAIRS,
    terms.fuzzy_term_clusters: terms_sql.TYPO_GROUPS,
    terms.similar_company_names: terms_sql.SIMILAR_NAMES,
    migrations.migration_job: migrations_sql.SCANNED_LINES,
    migrations.migration_from_wide_rows: migrations_sql.WIDE_ROW_LINES,
    migrations.migration_incremental_upsert: migrations_sql.UPSERT_OUTCOMES,
    migrations.migration_by_registry: migrations_sql.REGISTERED_LINES,
    migrations.migration_reconciliation: migrations_sql.RECONCILIATION_COUNTS,
    migrations.archive_read_back: migrations_sql.ACCESS_WEEK,
    migrations.log_rejects: migrations_sql.REJECTED_CELLS,
    migrations.reject_replay: migrations_sql.RECOVERED_EVENTS,
    migrations.extract_event_rows: migrations_sql.NAME_ATTRIBUTES,
    migrations.log_envelope: migrations_sql.ENVELOPES,
    migrations.flatten_http_access: migrations_sql.FLAT_REQUESTS,
    migrations.flatten_syslog: migrations_sql.FLAT_ENTRIES,
    migrations.flatten_api_access: migrations_sql.FLAT_API_CALLS,
    stages.typed_sources: stages_sql.LABELLED_TERMS,
    stages.merge_sources: stages_sql.MERGED_SIZES,
    stages.fold_terms: stages_sql.FOLDED_SPELLINGS,
    stages.fold_terms_udf: stages_sql.FOLDED_SPELLINGS,
    stages.preferred_variants: stages_sql.SEARCHABLE_DOCUMENTS,
    stages.preferred_variants_grouped_udf: stages_sql.FLAGGED_SPELLINGS,
    stages.criteria_sink_roundtrip: stages_sql.INDEX_SIZES,
    stages.filter_by_type: stages_sql.SYSLOG_RECORDS,
    stages.tsv_lines: stages_sql.SYSLOG_LINES,
    stages.migration_all: stages_sql.ALL_LINES,
    stages.migration_sink_counts: stages_sql.PARTITION_SIZES,
    store.cells_latest: store_sql.CURRENT_CELLS,
    store.store_compaction: store_sql.COMPACTED_SIZES,
    store.scan_events: store_sql.SCANNED_ROWS,
    store.scan_request_batch: store_sql.SCAN_SIZES,
    store.qualifier_inventory: store_sql.COLUMN_INVENTORY,
    store.payload_field_profile: store_sql.FIELD_PROFILE,
    store.salt_balance: store_sql.SALT_DISTRIBUTION,
    store.ingest_lag: store_sql.WRITE_DELAYS,
    store.cell_rewrite_audit: store_sql.REWRITES,
    store.host_clock_skew: store_sql.CLOCK_OFFSETS,
    store.duplicate_deliveries: store_sql.REDELIVERED_EVENTS,
    store.host_silence_gaps: store_sql.SILENT_PERIODS,
    reports.http_traffic_rollup: reports_sql.TRAFFIC_TOTALS,
    reports.endpoint_latency_percentiles: reports_sql.ENDPOINT_LATENCIES,
    reports.top_profiles_daily: reports_sql.TOP_VIEWED_PROFILES,
    reports.referrer_hosts: reports_sql.EXTERNAL_REFERRERS,
    reports.client_rate_peaks: reports_sql.HIGH_RATE_CLIENTS,
    reports.page_importance: reports_sql.PAGE_RANKS,
    reports.search_term_resolution: reports_sql.SEARCH_DEMAND,
    reports.search_corrections: reports_sql.CORRECTIONS,
    reports.api_usage_by_app: reports_sql.API_USAGE,
    reports.visit_sessions: reports_sql.VISITS,
    reports.search_to_contact_funnel: reports_sql.CONTACT_FUNNEL,
    reports.visitor_retention: reports_sql.WEEKLY_RETENTION,
    reports.visitor_identity_stitching: reports_sql.STITCHED_VISITORS,
    reports.redacted_access_export: reports_sql.REDACTED_REQUESTS,
    reports.syslog_error_bursts: reports_sql.ERROR_BURSTS,
    reports.syslog_message_patterns: reports_sql.PATTERN_COUNTS,
    reports.http_errors_with_syslog: reports_sql.FAILURES_WITH_CAUSES,
    streams.stream_migration: streams_sql.KEYED_LINES,
    streams.stream_criteria_index: streams_sql.LIVE_INDEX_DOCUMENTS,
    streams.stream_canonical_edits: streams_sql.TAGGED_ADDITIONS,
    streams.stream_new_terms: streams_sql.NEW_TERMS,
    streams.stream_http_error_rates: streams_sql.ERROR_RATES,
    streams.stream_visit_sessions: streams_sql.LIVE_VISITS,
    streams.stream_error_correlation: streams_sql.FAILURE_PAIRS,
}


@pytest.fixture(scope="module")
def checks(request, spark):
    """The selected checks, run a few at a time: on small tables one plan leaves most cores idle."""

    def check(plan, folder: str) -> None:
        result = plan(spark, folder)
        if plan in REFERENCE_SQL:
            assert_matches_sql(result, REFERENCE_SQL[plan], folder)
        else:
            result.collect()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == test_plan.__name__
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["plan"], case["tables"]): pool.submit(
                check, case["plan"], request.getfixturevalue(case["tables"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("plan", all_plans().values(), ids=all_plans())
@pytest.mark.parametrize("tables", ["awkward_tables", "empty_tables"])
def test_plan(checks, plan, tables):
    """A plan that SQL cannot state only has to finish here; its result is tested beside its subject."""
    checks[plan, tables].result()


@pytest.mark.parametrize(
    "wrong",
    [
        "SELECT type, n_rows + 1 AS n_rows, n_terms FROM ({})",
        "SELECT type, n_rows::INT AS n_rows, n_terms FROM ({})",
        "FROM ({}) WHERE type <> 'skills'",
    ],
)
def test_the_comparison_notices_wrong_values_types_and_rows(
    spark, awkward_tables, wrong
):
    result = stages.merge_sources(spark, awkward_tables)
    with pytest.raises(AssertionError):
        assert_matches_sql(
            result, wrong.format(stages_sql.MERGED_SIZES), awkward_tables
        )


def test_the_readme_lists_every_plan():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in all_plans() if f"`{name}`" not in readme] == []
