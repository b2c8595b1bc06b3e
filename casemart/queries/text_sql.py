"""What the jobs in :mod:`casemart.queries.text` return, in DuckDB's SQL."""

from casemart.queries.common_sql import HISTORY, SCORES

SUMMARIES = r"""
split AS (
    SELECT findings, [
        trim(piece, ' ') FOR piece IN regexp_extract_all(findings, '[^.!?\n]+[.!?]*')
        IF regexp_matches(piece, '[\p{L}\p{N}]')
    ] AS sentences
    FROM (SELECT DISTINCT findings FROM raw WHERE findings IS NOT NULL)
),
summaries AS (
    SELECT findings, CAST(len(sentences) AS INTEGER) AS num_sentences,
        CASE len(sentences) WHEN 0 THEN '' WHEN 1 THEN sentences[1] ELSE sentences[1] || ' ' || sentences[-1] END
        AS summary
    FROM split
)"""

ENRICHMENT = f"""{SCORES}, {SUMMARIES},
enrichment AS (
    SELECT findings, sentiment, CASE WHEN length(summary) <= length(findings) THEN summary ELSE findings END AS summary
    FROM scores JOIN summaries USING (findings)
)"""

TEXT_SENTIMENT = f"""
WITH {HISTORY}, {SCORES} SELECT row_id, sentiment, matched_tokens FROM raw LEFT JOIN scores USING (findings)"""

TEXT_SUMMARIZE = f"""
WITH {HISTORY}, {SUMMARIES} SELECT row_id, num_sentences, summary FROM raw LEFT JOIN summaries USING (findings)"""

ENRICH_ALL = f"""
WITH {HISTORY}, {ENRICHMENT}
SELECT row_id, reference_id, sentiment, summary FROM raw LEFT JOIN enrichment USING (findings)"""
