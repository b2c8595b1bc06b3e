"""What the jobs in :mod:`casemart.queries.layers` return, in DuckDB's SQL."""

from casemart.model import DESCRIPTIVE_FIELDS
from casemart.queries.common_sql import (
    DATE_COLUMNS,
    FACTS,
    FIELDS,
    HISTORY,
    MEASURES,
    MEMBERS,
    REPORTED,
    SCORES,
    uploaded_records_cte,
)
from casemart.queries.text_sql import ENRICHMENT


def _dimension_sql(dimension_name: str, first_column: str, second_column: str) -> str:
    return f"""
WITH {HISTORY}, {FACTS}, {MEMBERS}
SELECT surrogate_key AS {dimension_name}_sk, value_1 AS {first_column}, value_2 AS {second_column} FROM members WHERE dimension = '{dimension_name}'"""


def _report(group_keys: str) -> str:
    return f"""
WITH {HISTORY}, {FACTS}, {SCORES}
SELECT {group_keys}, {MEASURES}, row_number() OVER (ORDER BY {group_keys}) AS row_no
FROM facts LEFT JOIN scores USING (findings) GROUP BY {group_keys}"""


def _key_lookup_sql(dimension_name: str, first_column: str, second_column: str) -> str:
    predicate = f"dimension = '{dimension_name}' AND value_1 = {first_column} AND value_2 = {second_column}"
    return (
        f"(SELECT surrogate_key FROM members WHERE {predicate}) AS {dimension_name}_sk"
    )


FOREIGN_KEYS = f"""
    {_key_lookup_sql("diagnosis", "diagnosis_category", "diagnosis_sub_category")},
    {_key_lookup_sql("treatment", "treatment_category", "treatment_sub_category")},
    {_key_lookup_sql("patient", "age_range", "patient_gender")},
    {_key_lookup_sql("review", "review_type", "determination")},
    (SELECT date_sk FROM dates WHERE dates.report_year = facts.report_year) AS date_sk"""

_STAR_ROW_COUNTS = """
SELECT 'raw' AS table_name, count(*) AS row_count FROM raw
UNION ALL SELECT 'fact', count(*) FROM facts
UNION ALL SELECT 'dim_' || dimension, count(load_no) FROM key_rules LEFT JOIN members USING (dimension) GROUP BY ALL"""

BRONZE_LAYER_BUILD = f"""
WITH {uploaded_records_cte("load_no = 0")}, {ENRICHMENT}
SELECT file_name, {FIELDS}, sentiment, summary FROM raw LEFT JOIN enrichment USING (findings)"""

SILVER_LAYER_BUILD = f"""
WITH {HISTORY}, {FACTS}, {MEMBERS}, {ENRICHMENT}
SELECT row_id, reference_id, {FOREIGN_KEYS}, findings, sentiment, summary
FROM facts LEFT JOIN enrichment USING (findings)"""

GOLD_LAYER_BUILD = f"""
WITH {HISTORY}, {FACTS}, {SCORES}, {REPORTED}
SELECT reported.* EXCLUDE (load_no, findings), {MEASURES}
FROM reported LEFT JOIN scores USING (findings) GROUP BY ALL"""

WAREHOUSE_FULL_BUILD = f"""
WITH {uploaded_records_cte("load_no = 0")}, {FACTS}, {MEMBERS}, {REPORTED}
{_STAR_ROW_COUNTS}
UNION ALL SELECT report, count(load_no) FROM report_names LEFT JOIN report_groups USING (report) GROUP BY ALL"""

CSV_SCAN = f"""
WITH {uploaded_records_cte()}
SELECT file_name, {FIELDS}, NULL AS malformed_record FROM raw
UNION ALL BY NAME SELECT file_name, record AS malformed_record FROM records WHERE len(fields) <> 11"""

STAR_JOIN = f"""
WITH {HISTORY}, {FACTS}, {MEMBERS}
SELECT row_id, reference_id, report_year, decade, four_year_bin, {", ".join(DESCRIPTIVE_FIELDS)}
FROM facts JOIN dates USING (report_year)"""

WAREHOUSE_CHECKS = f"""
WITH {HISTORY}, {FACTS}, {MEMBERS},
ids AS (SELECT count(*) AS total, count(DISTINCT reference_id) AS distinct_ids FROM raw)
SELECT 'Reference_ID Uniqueness Check' AS check_name,
    unnest(['total_records', 'unique_reference_ids', 'duplicates']) AS subject,
    unnest([total, distinct_ids, total - distinct_ids]) AS value
FROM ids
UNION ALL SELECT 'Row Counts', * FROM ({_STAR_ROW_COUNTS})
UNION ALL SELECT 'Null Foreign Keys', 'NULL ' || upper(dimension[1]) || dimension[2:] || '_SK', 0 FROM key_rules"""

DIM_DIAGNOSIS = _dimension_sql(
    "diagnosis", "diagnosis_category", "diagnosis_sub_category"
)
DIM_TREATMENT = _dimension_sql(
    "treatment", "treatment_category", "treatment_sub_category"
)
DIM_PATIENT = _dimension_sql("patient", "age_range", "patient_gender")
DIM_REVIEW = _dimension_sql("review", "review_type", "determination")
DIM_DATE = f"WITH {HISTORY}, {FACTS}, {MEMBERS} SELECT {DATE_COLUMNS} FROM dates"

GOLD_YEAR_DETERMINATION = _report("report_year, determination")
GOLD_DIAG_TREAT_OUTCOME = _report(
    "report_year, diagnosis_category, treatment_category, determination"
)
GOLD_DEMOGRAPHICS_OUTCOME = _report(
    "report_year, age_range, patient_gender, determination"
)
