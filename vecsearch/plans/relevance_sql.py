"""DuckDB statements of what the relevance reports return, over the delivered tables."""

from vecsearch.plans.reference_sql import GRADE, ORACLES

GAINS = f"""gains AS (
    SELECT query_id, product_id, avg({GRADE}) AS gain
    FROM (SELECT DISTINCT id, query_id, product_id, label FROM relevance_judgments) GROUP BY ALL)"""

RANKING_NDCG = f"""
WITH {GAINS},
far AS (SELECT DISTINCT query_id, product_id, round(distance, 9) AS far FROM ({ORACLES['pair_distances']})),
ranked AS (
    SELECT query_id, gain, row_number() OVER (PARTITION BY query_id ORDER BY far, product_id) AS place,
           row_number() OVER (PARTITION BY query_id ORDER BY gain DESC) AS ideal
    FROM far JOIN gains USING (query_id, product_id))
SELECT query_id, count(*) AS n_products, sum(gain / log2(place + 1)) / nullif(sum(gain / log2(ideal + 1)), 0) AS ndcg
FROM ranked GROUP BY query_id"""

WORDS = "array_to_string(regexp_extract_all(lower(query), '[\\p{L}\\p{N}]+'), ' ')"
REQUESTS = f"requests AS (SELECT {WORDS} AS words, * FROM (SELECT DISTINCT * FROM search_requests))"
JUDGED = f"""judged AS (
    SELECT query_id, {WORDS} AS words FROM search_queries
    WHERE {WORDS} <> '' AND query_id IN (SELECT query_id FROM relevance_judgments))"""

DAILY_SEARCH_QUALITY = f"""
WITH {REQUESTS}, {JUDGED},
grades AS (SELECT words, avg(mean_grade) AS grade FROM judged LEFT JOIN ({ORACLES['search_quality_at_5']}) USING (query_id) GROUP BY words)
SELECT CAST(requested_at AS DATE) AS day, count(*) AS n_requests, count(g.words) AS n_covered, avg(g.grade) AS mean_grade
FROM requests r LEFT JOIN grades g ON r.words = g.words GROUP BY day"""

JUDGMENT_POOL = f"""
SELECT query_id, product_id, a.rank AS default_rank, b.rank AS supplied_rank
FROM ({ORACLES['batch_query_search']}) a FULL JOIN ({ORACLES['supplied_vector_search']}) b USING (query_id, product_id)
WHERE (query_id, product_id) NOT IN (SELECT (query_id, product_id) FROM relevance_judgments WHERE query_id IS NOT NULL AND product_id IS NOT NULL)"""

PRODUCT_EXPOSURE = f"""
SELECT p.product_id, count(r.request_id) AS n_shown, count(*) FILTER (r.rank = 1) AS n_first, min(r.rank) AS best_rank
FROM (SELECT DISTINCT product_id FROM product_catalog) p LEFT JOIN ({ORACLES['request_batch_search']}) r USING (product_id)
GROUP BY p.product_id"""

UNJUDGED_WORDS = f"""
WITH {REQUESTS}, {JUDGED}
SELECT words, count(*) AS n_requests FROM requests WHERE words <> '' AND words NOT IN (SELECT words FROM judged) GROUP BY words"""

HYBRID_SEARCH = f"""
WITH texts AS (
    SELECT product_id, regexp_extract_all(lower(coalesce(product_description, product_name)), '[\\p{{L}}\\p{{N}}]+') AS words
    FROM (SELECT DISTINCT * FROM product_catalog) WHERE coalesce(product_description, product_name) IS NOT NULL),
asked AS (SELECT query_id, unnest(list_distinct(regexp_extract_all(lower(query), '[\\p{{L}}\\p{{N}}]+'))) AS word FROM search_queries),
counted AS (SELECT product_id, length, word, count(*) AS f FROM (SELECT product_id, len(words) AS length, unnest(words) AS word FROM texts) GROUP BY ALL),
held AS (SELECT word, count(*) AS n FROM counted GROUP BY word),
every AS (SELECT count(*) AS total, avg(len(words)) AS mean FROM texts),
scored AS (
    SELECT query_id, product_id, sum(ln(1 + (total - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * length / mean)) AS score
    FROM asked JOIN counted USING (word) JOIN held USING (word), every GROUP BY query_id, product_id),
by_words AS (SELECT query_id, product_id, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 9) DESC, product_id) AS keyword_rank FROM scored),
usable AS (SELECT product_id, embedding FROM product_vectors SEMI JOIN texts USING (product_id) WHERE len(embedding) = 64),
distances AS (
    SELECT query_id, u.product_id, list_sum(list_transform(list_zip(q.embedding::DOUBLE[], u.embedding::DOUBLE[]), lambda x: (x[1] - x[2]) ** 2)) AS score
    FROM query_vectors q SEMI JOIN search_queries USING (query_id), usable u WHERE len(q.embedding) = 64),
by_vector AS (SELECT query_id, product_id, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 9), product_id) AS vector_rank FROM distances),
fused AS (
    SELECT query_id, product_id, keyword_rank, vector_rank, coalesce(1 / (60 + keyword_rank), 0) + coalesce(1 / (60 + vector_rank), 0) AS score
    FROM (FROM by_words WHERE keyword_rank <= 100) FULL JOIN (FROM by_vector WHERE vector_rank <= 100) USING (query_id, product_id)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 9) DESC, product_id) AS rank FROM fused)
SELECT query_id, rank, product_id, keyword_rank, vector_rank, score FROM ranked WHERE rank <= 5"""
