"""Expected results of the individual stages of the two main jobs, in DuckDB SQL."""

from foldscan.plans.migrations_sql import PARTITIONED_LINES, NAME_ATTRIBUTES
from foldscan.plans.shared_sql import EVENTS, TERMS
from foldscan.plans.terms_sql import SEARCH_DOCUMENTS

LABELLED_TERMS = f"WITH {TERMS} SELECT id, term, type FROM terms"

MERGED_SIZES = f"WITH {TERMS} SELECT type, count(*) AS n_rows, count(DISTINCT term) AS n_terms FROM terms GROUP BY type"

FOLDED_SPELLINGS = f"WITH {TERMS} SELECT DISTINCT term, normalized FROM terms"

FLAGGED_SPELLINGS = SEARCH_DOCUMENTS

SEARCHABLE_DOCUMENTS = f"FROM ({SEARCH_DOCUMENTS}) WHERE normalized <> ''"

INDEX_SIZES = f"""
WITH {TERMS}
SELECT type, count(DISTINCT normalized) AS n_groups, count(*) AS n_variants FROM spellings GROUP BY type
"""

SYSLOG_RECORDS = f"FROM ({NAME_ATTRIBUTES}) WHERE type = 'syslog'"

SYSLOG_LINES = (
    f"WITH {EVENTS} SELECT h_id, line AS value FROM log_events WHERE h_type = 'syslog'"
)

ALL_LINES = f"WITH {EVENTS} {PARTITIONED_LINES}"

PARTITION_SIZES = (
    f"SELECT * EXCLUDE (line), count(*) AS n_lines FROM ({ALL_LINES}) GROUP BY ALL"
)
