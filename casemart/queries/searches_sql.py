"""What the jobs in :mod:`casemart.queries.searches` return, in DuckDB's SQL."""

from casemart.queries.common_sql import HISTORY, tokens, year

POSTINGS = f"""
postings AS (
    SELECT load_no, row_id, term, count(*) AS tf
    FROM (SELECT load_no, row_id, unnest({tokens("findings")}) AS term FROM raw) GROUP BY ALL
)"""

SAVED_SEARCHES = "searches AS (FROM saved_searches)"

FILTER_PREDICATE = """(filter_year IS NULL OR filter_year = report_year)
    AND (filter_category IS NULL OR filter_category = diagnosis_category)"""

# Requires a "raw" CTE with unique row ids and a "searches" CTE.
MATCHES = f"""{POSTINGS},
lengths AS (SELECT row_id, sum(tf) AS length, sqrt(sum(pow(1 + ln(tf), 2))) AS norm FROM postings GROUP BY ALL),
search_terms AS (
    SELECT DISTINCT search_id, term FROM (SELECT search_id, unnest({tokens("query_text")}) AS term FROM searches)
    WHERE term <> 'and'
),
weights AS (
    SELECT *, ln(1 + ((SELECT count(*) FROM lengths) - df + 0.5e0) / (df + 0.5e0)) AS idf
    FROM (SELECT *, (SELECT count(*) FROM postings p WHERE p.term = s.term) AS df FROM search_terms s)
),
query_sizes AS (SELECT search_id, count(*) AS num_terms, sqrt(sum(idf * idf)) AS query_norm FROM weights GROUP BY ALL),
matches AS (
    SELECT search_id, row_id, CAST(count(*) AS INTEGER) AS matched_terms,
        sum(idf * 2.2 * tf / (tf + 0.3 + 0.9 * length / (SELECT avg(length) FROM lengths))) AS text_match,
        sum(idf * (1 + ln(tf))) / any_value(norm * query_norm) AS cosine_similarity
    FROM weights JOIN postings USING (term) JOIN lengths USING (row_id) JOIN raw USING (row_id)
    JOIN searches USING (search_id) JOIN query_sizes USING (search_id)
    WHERE {FILTER_PREDICATE}
    GROUP BY search_id, row_id, query_text, num_terms
    HAVING count(*) = num_terms OR NOT contains(query_text, ' AND ')
)"""


def rank(score_col: str) -> str:
    return f"CAST(row_number() OVER (PARTITION BY search_id ORDER BY round({score_col}, 9) DESC, row_id) AS INTEGER)"


def rrf_score_sql(score_col: str) -> str:
    return f"CASE WHEN {rank(score_col)} <= 100 THEN 1 / (60 + {rank(score_col)}) ELSE 0 END"


def _hybrid_search_sql(
    query: str,
    filter_year: str = "NULL",
    rank_by: str = "fused",
    year_expr: str = "report_year",
) -> str:
    return f"""
WITH {HISTORY},
searches AS (SELECT 0 AS search_id, '{query}' AS query_text, {filter_year} AS filter_year, NULL AS filter_category),
{MATCHES},
fusion AS (SELECT *, {rrf_score_sql("text_match")} + {rrf_score_sql("cosine_similarity")} AS fused FROM matches),
hits AS (FROM fusion QUALIFY {rank("fused")} <= 10)
SELECT {rank(rank_by)} AS hit_rank, row_id, diagnosis_category, {year_expr} AS report_year, findings,
    cosine_similarity, text_match
FROM hits JOIN raw USING (row_id)"""


def _saved_search_top_hits_sql(score_col: str) -> str:
    return f"""
WITH {HISTORY}, {SAVED_SEARCHES}, {MATCHES}
SELECT search_id, {rank(score_col)} AS hit_rank, row_id, {score_col} FROM matches QUALIFY hit_rank <= 10"""


SEARCH_INDEX_BUILD = f"""
WITH {HISTORY}, {POSTINGS}
SELECT term, count(*) AS num_documents, CAST(sum(tf) AS BIGINT) AS num_occurrences FROM postings GROUP BY ALL"""

SEARCH_HYBRID = _hybrid_search_sql("heart failure")
SEARCH_FILTERED = _hybrid_search_sql("surgery complications", "'2016'")
SEARCH_ALL_TERMS = _hybrid_search_sql(
    "neurology AND surgery",
    "'2018'",
    "cosine_similarity",
    "CAST(report_year AS INTEGER)",
)
SEARCH_TEXT_MATCH = _saved_search_top_hits_sql("text_match")
SEARCH_COSINE = _saved_search_top_hits_sql("cosine_similarity")

SEARCH_OUTCOME_REPORT = f"""
WITH {HISTORY}, {SAVED_SEARCHES}, {MATCHES}
SELECT search_id, {year("report_year")} AS report_year, count(*) AS num_matches,
    count(*) FILTER (trim(determination, ' ') = 'Overturned') AS num_overturned,
    count(*) FILTER (trim(determination, ' ') = 'Upheld') AS num_upheld
FROM matches JOIN raw USING (row_id) GROUP BY 1, 2"""

SEARCH_REQUEST_CHECK = r"""
WITH calls AS (
    SELECT DISTINCT call_id, CASE WHEN json_valid(request_json) THEN request_json END AS body FROM search_calls
),
parts AS (
    SELECT *, json_extract(body, '$.filter."@eq"') AS equality, json_keys(equality)[1] AS attribute,
        json_extract(equality, '$.*')[1] AS wanted,
        CASE WHEN coalesce(json_type(body, '$.limit'), 'NULL') = 'NULL' THEN 10
            WHEN json_type(body, '$.limit') LIKE '%BIGINT' THEN TRY_CAST(body ->> '$.limit' AS INTEGER) END AS most
    FROM calls
),
checked AS (
    SELECT *, CASE
        WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        WHEN (json_type(body, '$.query') = 'VARCHAR' AND regexp_matches(body ->> '$.query', '[\p{L}\p{N}]'))
            IS NOT TRUE THEN 'no_query'
        WHEN json_type(body, '$.columns') <> 'NULL' AND (json_type(body, '$.columns') <> 'ARRAY' OR len([
            name FOR name IN json_extract_string(body, '$.columns[*]')
            IF coalesce(name, '') NOT IN ('Findings', 'Diagnosis_Category', 'Report_Year')
        ]) > 0) THEN 'bad_column'
        WHEN json_type(body, '$.filter') <> 'NULL' AND (
            len(json_keys(body, '$.filter')) = 1 AND len(json_keys(equality)) = 1
            AND attribute IN ('Diagnosis_Category', 'Report_Year') AND json_type(wanted) = 'VARCHAR'
        ) IS NOT TRUE THEN 'bad_filter'
        WHEN (most >= 1) IS NOT TRUE THEN 'bad_limit'
        ELSE 'ok'
    END AS status
    FROM parts
)
SELECT call_id, status, CASE WHEN status = 'ok' THEN body ->> '$.query' END AS query_text,
    CASE WHEN status = 'ok' THEN attribute END AS filter_attribute,
    CASE WHEN status = 'ok' THEN wanted ->> '$' END AS filter_value, CASE WHEN status = 'ok' THEN most END AS max_hits
FROM checked"""

SEARCH_RESPONSE_FLATTEN = f"""
WITH calls AS (
    SELECT DISTINCT call_id,
        json_extract(CASE WHEN json_valid(response_json) THEN response_json END, '$.results[*]') AS results
    FROM search_calls
),
hits AS (SELECT call_id, generate_subscripts(results, 1) AS hit_no, unnest(results) AS hit FROM calls)
SELECT call_id, CAST(hit_no AS INTEGER) AS hit_no, hit ->> '$.Diagnosis_Category' AS diagnosis_category,
    {year("(hit ->> '$.Report_Year')")} AS report_year, hit ->> '$.Findings' AS findings,
    TRY_CAST(hit ->> '$."@scores".cosine_similarity' AS DOUBLE) AS cosine_similarity,
    TRY_CAST(hit ->> '$."@scores".text_match' AS DOUBLE) AS text_match
FROM hits"""
