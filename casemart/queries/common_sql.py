"""DuckDB SQL fragments for logic shared across jobs. Most constants are common table expressions (CTEs)."""

from casemart.model import DESCRIPTIVE_FIELDS, REVIEW_FIELDS

FIELDS = ", ".join(REVIEW_FIELDS)


def clean(column: str) -> str:
    return f"coalesce(trim({column}, ' '), 'Unspecified')"


def year(column: str) -> str:
    return f"CASE WHEN regexp_full_match({column}, ' *[0-9]{{1,9}} *') THEN CAST(trim({column}) AS INTEGER) END"


def tokens(column: str) -> str:
    return rf"regexp_extract_all(lower({column}), '[\p{{L}}\p{{N}}]+')"


def cleaned(table: str) -> str:
    field_exprs = ", ".join(
        f"{clean(field)} AS {field}" for field in DESCRIPTIVE_FIELDS
    )
    return f"SELECT * REPLACE ({year('report_year')} AS report_year, {field_exprs}) FROM {table}"


# HISTORY, ALL_LOADS and uploaded_records_cte each define the "raw" CTE, which holds a job's input reviews.
HISTORY = f"raw AS (SELECT 0 AS load_no, row_id, {FIELDS} FROM review_history)"

ALL_LOADS = f"""
raw AS (
    SELECT 0 AS load_no, row_id, {FIELDS} FROM review_history
    UNION ALL
    SELECT load_no, row_id, {FIELDS} FROM review_deltas
)"""


def uploaded_records_cte(condition: str = "true") -> str:
    field_exprs = ", ".join(
        f"fields[{i}] AS {field}" for i, field in enumerate(REVIEW_FIELDS, 1)
    )
    return rf"""
lines AS (
    SELECT load_no, file_name, unnest(regexp_extract_all(content, '(?:[^"\r\n]|"[^"]*")+')[2:]) AS record
    FROM (SELECT DISTINCT load_no, file_name, content FROM staged_files WHERE {condition})
),
records AS (
    SELECT *, [
        CASE WHEN value NOT IN ('NULL', 'null', '') THEN value END FOR value IN [
            CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^,]*)', 1)
        ]
    ] AS fields
    FROM lines
),
raw AS (SELECT load_no, file_name, {field_exprs} FROM records WHERE len(fields) = 11)"""


FACTS = f"""
cleaned AS ({cleaned("raw")}),
fact_loads AS (
    SELECT reference_id, min(load_no) AS load_no FROM cleaned
    WHERE reference_id IS NOT NULL AND report_year IS NOT NULL GROUP BY reference_id
),
facts AS (SELECT * FROM cleaned JOIN fact_loads USING (reference_id, load_no) WHERE report_year IS NOT NULL)"""

SCORES = f"""
scored_texts AS (SELECT findings, row_number() OVER (ORDER BY findings) AS text_no FROM raw GROUP BY findings),
words AS (
    SELECT text_no, unnest(list) AS term, generate_subscripts(list, 1) AS place
    FROM (SELECT text_no, {tokens("findings")} AS list FROM scored_texts)
),
signed AS (
    SELECT text_no, term, bool_or(term IN ('no', 'not', 'never', 'without'))
        OVER (PARTITION BY text_no ORDER BY place ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS negated
    FROM words
),
sums AS (
    SELECT text_no, CAST(sum(CASE WHEN negated THEN -weight ELSE weight END) AS DOUBLE) AS s, count(*) AS n
    FROM signed JOIN sentiment_lexicon USING (term) GROUP BY text_no
),
scores AS (
    SELECT findings, coalesce(s / sqrt(s * s + 15), 0) AS sentiment, coalesce(n, 0) AS matched_tokens
    FROM scored_texts LEFT JOIN sums USING (text_no) WHERE findings IS NOT NULL
)"""

# Depends on FACTS.
MEMBERS = """
pairs AS (
    SELECT 'diagnosis' AS dimension, diagnosis_category AS value_1, diagnosis_sub_category AS value_2, load_no
    FROM cleaned
    UNION ALL SELECT 'treatment', treatment_category, treatment_sub_category, load_no FROM cleaned
    UNION ALL SELECT 'patient', age_range, patient_gender, load_no FROM cleaned
    UNION ALL SELECT 'review', review_type, determination, load_no FROM cleaned
    UNION ALL SELECT 'date', CAST(report_year AS VARCHAR), NULL, load_no FROM cleaned WHERE report_year IS NOT NULL
),
key_rules (dimension, first_key, key_step) AS (
    VALUES ('diagnosis', 100, 5), ('treatment', 200, 7), ('patient', 400, 1), ('review', 300, 2), ('date', 1, 1)
),
members AS (
    SELECT dimension, value_1, value_2, first_key + key_step * (row_number() OVER (
        PARTITION BY dimension
        ORDER BY load_no, CASE WHEN dimension = 'date' THEN length(value_1) END, value_1, value_2
    ) - 1) AS surrogate_key, load_no
    FROM (SELECT dimension, value_1, value_2, min(load_no) AS load_no FROM pairs GROUP BY ALL)
    JOIN key_rules USING (dimension)
),
dates AS (
    SELECT surrogate_key AS date_sk, TRY_CAST(value_1 AS INTEGER) AS report_year, report_year // 10 * 10 AS decade,
        CAST(floor((report_year - 2001) / 4) AS INTEGER) * 4 + 2001 AS four_year_bin_start,
        four_year_bin_start + 3 AS four_year_bin_end,
        four_year_bin_start || '-' || four_year_bin_end AS four_year_bin, load_no
    FROM members WHERE dimension = 'date'
)"""
DATE_COLUMNS = "date_sk, report_year, decade, four_year_bin, four_year_bin_start, four_year_bin_end"

# Depends on FACTS. One row per fact and report; grouping keys that a report does not use are null.
REPORTED = """
reported AS (
    SELECT report, report_year,
        CASE WHEN report = 'diag_treat_outcome' THEN diagnosis_category END AS diagnosis_category,
        CASE WHEN report = 'diag_treat_outcome' THEN treatment_category END AS treatment_category,
        CASE WHEN report = 'demographics_outcome' THEN age_range END AS age_range,
        CASE WHEN report = 'demographics_outcome' THEN patient_gender END AS patient_gender,
        determination, load_no, findings
    FROM (SELECT *, unnest(['year_determination', 'diag_treat_outcome', 'demographics_outcome']) AS report FROM facts)
),
report_names AS (SELECT unnest(['year_determination', 'diag_treat_outcome', 'demographics_outcome']) AS report),
report_groups AS (SELECT * EXCLUDE (load_no, findings), min(load_no) AS load_no FROM reported GROUP BY ALL)"""

MEASURES = "count(*) AS num_reviews, round(avg(sentiment), 12) AS avg_sentiment"
