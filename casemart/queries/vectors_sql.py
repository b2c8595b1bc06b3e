"""What the exact jobs in :mod:`casemart.queries.vectors` return, in DuckDB's SQL."""

from casemart.queries.common_sql import HISTORY
from casemart.queries.searches_sql import (
    MATCHES,
    FILTER_PREDICATE,
    SAVED_SEARCHES,
    rrf_score_sql,
    rank,
)


def valid_embeddings_sql(table: str) -> str:
    return f"""(
    SELECT * REPLACE (CAST(embedding AS DOUBLE[]) AS embedding) FROM {table}
    WHERE len(embedding) = 32 AND len([x FOR x IN embedding IF isfinite(x)]) = 32
        AND len([x FOR x IN embedding IF x <> 0]) > 0
)"""


# Cosine similarity between each saved search and every review that passes its filters.
COSINES = f"""
cosines AS (
    SELECT search_id, row_id, query_text, list_cosine_similarity(s.embedding, v.embedding) AS cosine_similarity
    FROM review_history JOIN {valid_embeddings_sql("finding_vectors")} v USING (row_id)
    JOIN {valid_embeddings_sql("saved_searches")} s ON {FILTER_PREDICATE}
)"""

SEARCH_VECTOR_EXACT = f"""
WITH {COSINES}
SELECT search_id, {rank("cosine_similarity")} AS hit_rank, row_id, cosine_similarity FROM cosines
QUALIFY hit_rank <= 10"""

SEARCH_FUSED_BATCH = f"""
WITH {HISTORY}, {SAVED_SEARCHES}, {MATCHES}, {COSINES},
shares AS (
    SELECT search_id, row_id, {rrf_score_sql("text_match")} AS share FROM matches
    UNION ALL
    SELECT search_id, row_id, {rrf_score_sql("cosine_similarity")} FROM cosines c
    WHERE contains(query_text, ' AND ') IS NOT TRUE OR search_id NOT IN (SELECT search_id FROM search_terms)
        OR EXISTS (FROM matches m WHERE m.search_id = c.search_id AND m.row_id = c.row_id)
)
SELECT search_id, {rank("fused_score")} AS hit_rank, row_id, fused_score
FROM (SELECT search_id, row_id, sum(share) AS fused_score FROM shares WHERE share > 0 GROUP BY ALL)
QUALIFY hit_rank <= 10"""
