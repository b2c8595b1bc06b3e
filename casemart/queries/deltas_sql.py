"""What the jobs in :mod:`casemart.queries.deltas` return, in DuckDB's SQL."""

from casemart.queries.common_sql import (
    ALL_LOADS,
    DATE_COLUMNS,
    FACTS,
    FIELDS,
    MEASURES,
    MEMBERS,
    REPORTED,
    SCORES,
    tokens,
    uploaded_records_cte,
    year,
)
from casemart.queries.layers_sql import FOREIGN_KEYS
from casemart.queries.searches_sql import FILTER_PREDICATE
from casemart.queries.text_sql import ENRICHMENT

# Depends on FACTS.
VALIDATED = f"""
screened AS (
    SELECT raw.*, CASE
        WHEN reference_id IS NULL THEN 'null_id'
        WHEN fact_loads.load_no < raw.load_no THEN 'already_loaded'
        WHEN report_year IS NULL THEN 'null_year'
        WHEN ({year("report_year")}) IS NULL THEN 'bad_year'
    END AS reason
    FROM raw LEFT JOIN fact_loads USING (reference_id)
)"""

INCREMENTAL_LOAD = f"""
WITH {ALL_LOADS}, {FACTS}, {ENRICHMENT}
SELECT load_no, row_id, {FIELDS}, sentiment, summary FROM facts LEFT JOIN enrichment USING (findings)"""

GOLD_REFRESH = f"""
WITH {ALL_LOADS}, {FACTS}, {REPORTED}
SELECT l.load_no, n.report,
    (SELECT count(*) FROM report_groups g WHERE g.report = n.report AND g.load_no < l.load_no) AS rows_before,
    (SELECT nullif(count(*), 0) FROM facts f WHERE f.load_no < l.load_no) AS reviews_before,
    (SELECT count(*) FROM report_groups g WHERE g.report = n.report AND g.load_no <= l.load_no) AS rows_after,
    (SELECT nullif(count(*), 0) FROM facts f WHERE f.load_no <= l.load_no) AS reviews_after,
    (SELECT count(*) FROM facts f WHERE f.load_no <= l.load_no) AS fact_rows
FROM (SELECT DISTINCT load_no FROM review_deltas) l, report_names n"""

INCREMENTAL_LOAD_FROM_FILES = f"""
WITH {uploaded_records_cte()}, {FACTS}, {SCORES}
SELECT report_year, determination, {MEASURES} FROM facts LEFT JOIN scores USING (findings) GROUP BY ALL"""

INCREMENTAL_LOAD_RESTART = f"""
WITH {ALL_LOADS}, {FACTS}, {MEMBERS},
stored AS (
    SELECT 'raw' AS table_name, load_no FROM raw
    UNION ALL SELECT 'fact', load_no FROM facts
    UNION ALL SELECT 'dim_' || dimension, load_no FROM members
),
names AS (SELECT unnest(['raw', 'fact']) AS table_name UNION ALL SELECT 'dim_' || dimension FROM key_rules)
SELECT l.load_no, n.table_name,
    (SELECT count(*) FROM stored s WHERE s.table_name = n.table_name AND s.load_no = l.load_no) AS added_rows,
    (SELECT count(*) FROM stored s WHERE s.table_name = n.table_name AND s.load_no <= l.load_no) AS total_rows
FROM (SELECT 0 AS load_no UNION SELECT load_no FROM review_deltas) l, names n"""

WAREHOUSE_PUBLISH = f"""
WITH {ALL_LOADS}, {FACTS}, {MEMBERS}, {REPORTED},
stored AS (
    SELECT 'raw' AS table_name, load_no FROM raw
    UNION ALL SELECT 'fact', load_no FROM facts
    UNION ALL SELECT 'dim_' || dimension, load_no FROM members
    UNION ALL SELECT report, load_no FROM report_groups
),
names AS (
    SELECT unnest(['raw', 'fact']) AS table_name, false AS is_report
    UNION ALL SELECT 'dim_' || dimension, false FROM key_rules
    UNION ALL SELECT report, true FROM report_names
)
SELECT l.load_no, n.table_name,
    (SELECT count(*) FROM stored s WHERE s.table_name = n.table_name AND s.load_no <= l.load_no) AS row_count,
    (SELECT nullif(count(*), 0) FROM facts f WHERE n.is_report AND f.load_no <= l.load_no) AS total_reviews
FROM (SELECT 0 AS load_no UNION SELECT load_no FROM review_deltas) l, names n"""

LOAD_SEARCH_FRESHNESS = f"""
WITH {ALL_LOADS},
asked AS (SELECT *, [term FOR term IN {tokens("query_text")} IF term <> 'and'] AS terms FROM saved_searches),
matches AS (
    SELECT search_id, load_no FROM asked JOIN (SELECT *, {tokens("findings")} AS words FROM raw) ON {FILTER_PREDICATE}
    WHERE list_has_any(words, terms) AND (list_has_all(words, terms) OR NOT contains(query_text, ' AND '))
)
SELECT l.load_no, s.search_id, count(m.load_no) AS num_matches,
    count(m.load_no) FILTER (m.load_no = l.load_no) AS new_matches
FROM (SELECT 0 AS load_no UNION SELECT load_no FROM review_deltas) l CROSS JOIN saved_searches s
LEFT JOIN matches m ON m.search_id = s.search_id AND m.load_no <= l.load_no
GROUP BY l.load_no, s.search_id"""

LOAD_WITHDRAW = f"""
WITH {ALL_LOADS}, {FACTS},
judged AS (
    SELECT *, load_no IS NOT DISTINCT FROM (SELECT min(load_no) FROM review_deltas) AS withdrawn
    FROM cleaned WHERE reference_id IS NOT NULL AND report_year IS NOT NULL
),
compared AS (
    SELECT *, load_no = min(load_no) OVER same_id AS was_fact,
        NOT withdrawn AND load_no = min(load_no) FILTER (NOT withdrawn) OVER same_id AS is_fact
    FROM judged WINDOW same_id AS (PARTITION BY reference_id)
)
SELECT load_no, row_id, reference_id, report_year, determination,
    CASE WHEN was_fact AND is_fact THEN 'kept' WHEN was_fact THEN 'removed' ELSE 'admitted' END AS change
FROM compared WHERE was_fact OR is_fact"""

BRONZE_DELTA_APPEND = f"""
WITH {uploaded_records_cte("load_no > 0")}
SELECT load_no, file_name, {FIELDS}, CAST(NULL AS DOUBLE) AS sentiment, CAST(NULL AS VARCHAR) AS summary FROM raw"""

DIM_APPEND = f"WITH {ALL_LOADS}, {FACTS}, {MEMBERS} SELECT * FROM members WHERE dimension <> 'date'"

DIM_DATE_APPEND = (
    f"WITH {ALL_LOADS}, {FACTS}, {MEMBERS} SELECT {DATE_COLUMNS}, load_no FROM dates"
)

NEWEST_MEMBERS = f"""
WITH {ALL_LOADS}, {FACTS}, {MEMBERS}
SELECT dimension, surrogate_key, load_no, value_1, value_2 FROM members
QUALIFY row_number() OVER (PARTITION BY dimension ORDER BY surrogate_key DESC)
    <= CASE dimension WHEN 'patient' THEN 1 WHEN 'review' THEN 4 WHEN 'date' THEN 6 ELSE 10 END"""

FACT_APPEND = f"WITH {ALL_LOADS}, {FACTS}, {MEMBERS} SELECT load_no, row_id, reference_id, {FOREIGN_KEYS} FROM facts"

FACT_REJECTS = f"""
WITH {ALL_LOADS}, {FACTS}, {VALIDATED}
SELECT load_no, row_id, reference_id, report_year, reason FROM screened WHERE reason IS NOT NULL"""

FACT_UPSERT_LATEST = f"""
WITH {ALL_LOADS}, {FACTS}
SELECT reference_id, cleaned.* EXCLUDE (reference_id),
    min(load_no) OVER versions AS first_load_no, count(*) OVER versions AS num_versions
FROM cleaned WHERE reference_id IS NOT NULL AND report_year IS NOT NULL
WINDOW versions AS (PARTITION BY reference_id)
QUALIFY row_number() OVER (PARTITION BY reference_id ORDER BY load_no DESC, row_id DESC) = 1"""

GOLD_INCREMENTAL_MERGE = f"""
WITH {ALL_LOADS}, {FACTS}, {SCORES}
SELECT report_year, diagnosis_category, treatment_category, determination, {MEASURES}, max(load_no) AS last_load_no
FROM facts LEFT JOIN scores USING (findings) GROUP BY ALL"""
