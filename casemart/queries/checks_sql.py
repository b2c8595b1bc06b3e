"""What the jobs in :mod:`casemart.queries.checks` return, in DuckDB's SQL."""

from casemart.model import DESCRIPTIVE_FIELDS, DIMENSIONS, REVIEW_FIELDS
from casemart.queries.common_sql import ALL_LOADS, FACTS, uploaded_records_cte, year
from casemart.queries.deltas_sql import VALIDATED

_KEY_FIELDS = ("report_year", *DESCRIPTIVE_FIELDS)

CHECK_UNIQUENESS = f"""
WITH {ALL_LOADS}
SELECT 'Reference_ID Uniqueness Check' AS check_name, count(*) AS total_records,
    count(DISTINCT reference_id) AS unique_reference_ids, total_records - unique_reference_ids AS duplicates
FROM raw"""

CHECK_NULL_KEYS = f"WITH {ALL_LOADS}, {FACTS}" + " UNION ALL".join(
    f"""
    SELECT 'NULL {dimension.name.title()}_SK' AS issue, count(*) AS num_rows
    FROM (FROM cleaned WHERE load_no > 0)
    ANTI JOIN (FROM cleaned WHERE load_no = 0) USING ({", ".join(dimension.natural_key)})"""
    for dimension in DIMENSIONS
)

CHECK_COLUMNS = f"WITH {ALL_LOADS}" + " UNION ALL".join(
    f"""
    SELECT '{column}' AS column_name,
        CASE WHEN column_name IN ('reference_id', 'age_range', 'patient_gender') THEN 50 ELSE 255 END AS length_limit,
        (SELECT count(*) FROM raw WHERE {column} IS NULL) AS null_rows,
        (SELECT count(*) FROM raw WHERE length({expr}) > length_limit) AS too_long_rows,
        (SELECT CAST(max(length({expr})) AS INTEGER) FROM raw) AS max_length"""
    for column, expr in [
        ("reference_id", "reference_id"),
        *((f, f"trim({f}, ' ')") for f in DESCRIPTIVE_FIELDS),
    ]
)

CHECK_CSV_FILES = f"""
WITH {uploaded_records_cte()}
SELECT file_name, uploads, count(record) AS num_records, count(*) FILTER (len(fields) <> 11) AS malformed_records,
    count(*) FILTER (len(fields) = 11 AND fields[1] IS NULL) AS null_ids,
    count(*) FILTER (len(fields) = 11 AND ({year("fields[2]")}) IS NULL) AS unusable_years
FROM (SELECT file_name, count(*) AS uploads FROM staged_files GROUP BY ALL) LEFT JOIN records USING (file_name)
GROUP BY ALL"""

CHECK_DELTA_ARRIVAL = f"""
WITH {ALL_LOADS}, {FACTS}, {VALIDATED}
SELECT reference_id, count(*) AS raw_rows, count(*) FILTER (reason IS NULL) AS fact_rows,
    min(load_no) FILTER (reason IS NULL) AS fact_load_no
FROM screened WHERE contains(reference_id, 'SAM') GROUP BY ALL"""

CHECK_LOAD_DRIFT = f"""
WITH {ALL_LOADS}, {FACTS},
cells AS (
    SELECT load_no, unnest({list(_KEY_FIELDS)}) AS field_name,
        unnest([{", ".join(f"CAST({field} AS VARCHAR)" for field in _KEY_FIELDS)}]) AS value
    FROM cleaned
),
counts AS (
    SELECT loads.load_no, field_name, value, count(*) FILTER (cells.load_no = loads.load_no) AS held,
        count(*) FILTER (cells.load_no < loads.load_no) AS held_before
    FROM (SELECT DISTINCT load_no FROM raw) loads JOIN cells ON cells.load_no <= loads.load_no
    WHERE loads.load_no > (SELECT min(load_no) FROM raw) GROUP BY 1, 2, 3
),
gains AS (
    SELECT *, held / sum(held) OVER field - held_before / sum(held_before) OVER field AS gain
    FROM counts WINDOW field AS (PARTITION BY load_no, field_name)
)
SELECT load_no, field_name, CAST(sum(held) AS BIGINT) AS num_rows, count(*) FILTER (held_before = 0) AS new_values,
    CAST(coalesce(sum(held) FILTER (held_before = 0), 0) AS BIGINT) AS new_value_rows, sum(abs(gain)) / 2 AS drift,
    first(value ORDER BY gain DESC, value NULLS FIRST) AS top_gainer, max(gain) AS top_gain
FROM gains GROUP BY 1, 2"""

LOAD_RECONCILIATION = f"""
WITH {ALL_LOADS}, {FACTS}, {VALIDATED},
per_load AS (
    SELECT load_no, count(*) AS raw_rows, count(*) FILTER (reason IS NULL) AS fact_rows,
        count(*) FILTER (reason = 'null_id') AS null_id_rows,
        count(*) FILTER (reason = 'already_loaded') AS already_loaded_rows,
        count(*) FILTER (reason IN ('null_year', 'bad_year')) AS unusable_year_rows
    FROM screened GROUP BY ALL
)
SELECT *, CAST(sum(raw_rows) OVER (ORDER BY load_no) AS BIGINT) AS raw_total,
    CAST(sum(fact_rows) OVER (ORDER BY load_no) AS BIGINT) AS fact_total
FROM per_load"""

RESENT_REVIEW_CHANGES = f"""
WITH {ALL_LOADS}, {FACTS},
kept AS (FROM facts QUALIFY row_number() OVER (PARTITION BY reference_id ORDER BY row_id) = 1)""" + " UNION ALL".join(
    f"""
    SELECT sent.row_id, '{field}' AS field_name, reference_id,
        CAST(kept.{field} AS VARCHAR) AS stored_value, CAST(sent.{field} AS VARCHAR) AS sent_value
    FROM cleaned sent JOIN kept USING (reference_id)
    WHERE kept.load_no < sent.load_no AND kept.{field} IS DISTINCT FROM sent.{field}"""
    for field in REVIEW_FIELDS[1:]
)

_CHANGES = ", ".join(
    f"CASE WHEN {field} IS DISTINCT FROM lag({field}) OVER by_load THEN '{field}' END"
    for field in REVIEW_FIELDS[1:]
)

REVIEW_TIMELINE = f"""
WITH {ALL_LOADS}, {FACTS},
sent AS (
    FROM cleaned WHERE reference_id IS NOT NULL AND report_year IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY reference_id, load_no)
),
compared AS (
    SELECT *, CASE WHEN lag(load_no) OVER by_load IS NOT NULL THEN concat_ws(',', {_CHANGES}) END AS changed_fields
    FROM sent WINDOW by_load AS (PARTITION BY reference_id ORDER BY load_no)
)
SELECT reference_id, CAST(row_number() OVER versions AS INTEGER) AS version_no, load_no AS valid_from_load,
    lead(load_no) OVER versions AS valid_until_load, changed_fields, row_id, {", ".join(_KEY_FIELDS)}
FROM compared WHERE changed_fields IS DISTINCT FROM ''
WINDOW versions AS (PARTITION BY reference_id ORDER BY load_no)"""

LATE_ARRIVAL_RESTATEMENT = f"""
WITH {ALL_LOADS}, {FACTS},
added AS (SELECT load_no, report_year, determination, count(*) AS added_reviews FROM facts GROUP BY ALL),
late AS (
    SELECT *, (
        SELECT count(*) FROM facts f
        WHERE f.load_no < a.load_no AND f.report_year = a.report_year AND f.determination = a.determination
    ) AS reviews_before
    FROM added a WHERE EXISTS (FROM added e WHERE e.load_no < a.load_no AND e.report_year = a.report_year)
)
SELECT load_no, report_year, determination, reviews_before, added_reviews,
    reviews_before + added_reviews AS reviews_after
FROM late"""
