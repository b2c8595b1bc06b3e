"""What the jobs in :mod:`casemart.queries.streams` have stored in the end, in DuckDB's SQL."""

from casemart.queries.common_sql import (
    ALL_LOADS,
    FACTS,
    FIELDS,
    uploaded_records_cte,
    year,
)
from casemart.queries.searches_sql import MATCHES, POSTINGS, SAVED_SEARCHES
from casemart.queries.text_sql import ENRICHMENT

STREAM_INGEST = f"WITH {uploaded_records_cte()}, {FACTS} SELECT load_no, file_name, {FIELDS} FROM facts"

SEARCH_INDEX_REFRESH = f"""
WITH {ALL_LOADS}, {POSTINGS}
SELECT term, count(*) AS num_documents, count(*) FILTER (load_no > 0) AS new_documents,
    CAST(sum(tf) AS BIGINT) AS num_occurrences
FROM postings GROUP BY ALL"""

STREAM_ENRICH = f"""
WITH raw AS (FROM review_deltas), {ENRICHMENT}
SELECT row_id, load_no, reference_id, sentiment, summary FROM raw LEFT JOIN enrichment USING (findings)"""

STREAM_SEARCH_ALERTS = f"""
WITH raw AS (FROM review_deltas), {SAVED_SEARCHES}, {MATCHES}
SELECT search_id, row_id, reference_id, matched_terms FROM matches JOIN raw USING (row_id)"""

STREAM_GOLD_TOTALS = f"""
WITH {ALL_LOADS}, {FACTS} SELECT report_year, determination, count(*) AS num_reviews FROM facts GROUP BY ALL"""

STREAM_ARRIVAL_MONITOR = f"""
SELECT load_no, date_trunc('hour', landed_at AT TIME ZONE 'UTC') AS hour_start, count(*) AS num_rows,
    count(*) FILTER (reference_id IS NULL) AS null_ids,
    count(*) FILTER (({year("report_year")}) IS NULL) AS unusable_years,
    count(*) FILTER (findings IS NULL) AS null_findings
FROM review_deltas GROUP BY ALL"""
