"""What the jobs in :mod:`casemart.queries.outcomes` return, in DuckDB's SQL."""

from casemart.queries.common_sql import FACTS, HISTORY, MEMBERS, tokens

_DECIDED = f"""{HISTORY}, {FACTS},
decided AS (
    SELECT *, determination = 'Overturned' AS overturned FROM facts WHERE determination IN ('Upheld', 'Overturned')
)"""
_COUNTS = "count(*) AS num_decided, count(*) FILTER (overturned) AS num_overturned"
_RATES = f"{_COUNTS}, num_overturned / num_decided AS overturn_rate"
_DRILLDOWN_COLUMNS = "diagnosis_category, diagnosis_sub_category, treatment_category, treatment_sub_category"

OVERTURN_RATE_TREND = f"""
WITH {_DECIDED}, rates AS (SELECT review_type, report_year, {_RATES} FROM decided GROUP BY 1, 2)
SELECT this.*, this.overturn_rate - before.overturn_rate AS rate_change
FROM rates this
LEFT JOIN rates before ON before.review_type = this.review_type AND before.report_year = this.report_year - 1"""

OVERTURN_HOTSPOTS = f"""
WITH {_DECIDED},
rates AS (SELECT report_year, diagnosis_category, treatment_category, {_RATES} FROM decided GROUP BY 1, 2, 3)
SELECT report_year, CAST(row_number() OVER (
    PARTITION BY report_year ORDER BY num_overturned DESC, diagnosis_category, treatment_category
) AS INTEGER) AS hotspot_rank, rates.* EXCLUDE (report_year)
FROM rates WHERE num_overturned > 0 QUALIFY hotspot_rank <= 10"""

DEMOGRAPHIC_DISPARITY = f"""
WITH {_DECIDED}
SELECT age_range, patient_gender, {_COUNTS}, sum(expected) AS expected_overturned,
    num_overturned / nullif(expected_overturned, 0) AS disparity_ratio
FROM (
    SELECT *, avg(CAST(overturned AS INTEGER)) OVER (PARTITION BY report_year, diagnosis_category) AS expected
    FROM decided
)
GROUP BY 1, 2"""

DEMOGRAPHICS_MASKED = f"""
WITH {HISTORY}, {FACTS},
cells AS (SELECT report_year, age_range, patient_gender, determination, count(*) AS n FROM facts GROUP BY ALL),
patients AS (
    SELECT report_year, age_range, patient_gender, CAST(sum(n) AS BIGINT) AS total,
        CASE WHEN sum(n) FILTER (n < 11) < 11 THEN first(determination ORDER BY n, determination) FILTER (n >= 11)
        END AS hidden_too
    FROM cells GROUP BY 1, 2, 3
)
SELECT cells.* EXCLUDE (n), CASE WHEN n >= 11 AND determination IS DISTINCT FROM hidden_too THEN n END AS num_reviews,
    CASE WHEN total >= 11 THEN total END AS group_reviews
FROM cells JOIN patients USING (report_year, age_range, patient_gender)"""

PERIOD_ROLLUP = f"""
WITH {HISTORY}, {FACTS}, {MEMBERS},
labelled AS (
    SELECT unnest(['four_year_bin', 'decade', 'all']) AS grain,
        unnest([four_year_bin, CAST(decade AS VARCHAR), 'all']) AS period, determination
    FROM facts JOIN dates USING (report_year)
)
SELECT *, num_reviews / sum(num_reviews) OVER (PARTITION BY grain, period) AS share
FROM (SELECT grain, period, determination, count(*) AS num_reviews FROM labelled GROUP BY ALL)"""

CLINICAL_DRILLDOWN = f"""
WITH {HISTORY}, {FACTS}
SELECT CAST(list_count([{_DRILLDOWN_COLUMNS}]) AS INTEGER) AS depth, *
FROM (
    SELECT {_DRILLDOWN_COLUMNS}, count(*) AS num_reviews, count(*) FILTER (determination = 'Overturned') AS num_overturned
    FROM facts GROUP BY ROLLUP ({_DRILLDOWN_COLUMNS}) HAVING count(*) > 0
)"""

OUTCOME_TERMS = f"""
WITH {HISTORY}, {FACTS},
texts AS (FROM cleaned WHERE findings IS NOT NULL AND determination IN ('Upheld', 'Overturned')),
totals AS (
    SELECT diagnosis_category, count(*) FILTER (determination = 'Overturned') AS all_a,
        count(*) FILTER (determination = 'Upheld') AS all_b
    FROM texts GROUP BY ALL
),
counts AS (
    SELECT diagnosis_category, term, count(*) FILTER (determination = 'Overturned') AS a,
        count(*) FILTER (determination = 'Upheld') AS b
    FROM (SELECT *, unnest(list_distinct({tokens("findings")})) AS term FROM texts) GROUP BY ALL
),
scored AS (
    SELECT *, round(ln((a + 0.5e0) * (all_b - b + 0.5e0) / ((all_a - a + 0.5e0) * (b + 0.5e0))), 9) AS log_odds
    FROM counts JOIN totals USING (diagnosis_category) WHERE a + b >= 10
)
SELECT diagnosis_category,
    CAST(row_number() OVER (PARTITION BY diagnosis_category ORDER BY log_odds DESC, term) AS INTEGER) AS term_rank,
    term, a AS overturned_rows, b AS upheld_rows, log_odds
FROM scored QUALIFY term_rank <= 10"""
