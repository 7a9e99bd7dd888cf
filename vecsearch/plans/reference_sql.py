"""Reference SQL (DuckDB dialect) stating what the queries return, over the delivered
tables registered as views under their own names. Tests run each statement in DuckDB and
compare it with the Spark query of the same name.

The statements are composed from shared fragments: one row per key, the grade of a
label, the default encoder as sparse ``(key, bucket, value)`` rows, and squared distances
``|q|^2 + |p|^2 - 2 q.p`` over the FLOAT values read as doubles.
"""

from __future__ import annotations

DIM = 384

PRODUCTS = """products AS (
    SELECT DISTINCT ON (product_id) product_id, product_name, product_class,
           coalesce(product_description, product_name) AS product_text
    FROM product_catalog)"""

JUDGMENTS = """judgments AS (
    SELECT DISTINCT ON (id) id, query_id, product_id, label,
           CAST(CASE WHEN lower(label) = 'exact' THEN 1.0 WHEN lower(label) = 'partial' THEN 0.75 ELSE 0.0 END AS DOUBLE) AS grade
    FROM relevance_judgments)"""

PAIRS = """pairs AS (
    SELECT j.id, j.query_id, q.query, q.query_class, j.product_id, p.product_name, p.product_text, j.grade AS score
    FROM judgments j JOIN search_queries q ON q.query_id = j.query_id JOIN products p ON p.product_id = j.product_id)"""


def encode(name: str, source: str) -> str:
    """CTEs ``<name>_keys(key, s)`` and ``<name>_vec(key, b, x)`` for ``source(key, text)``."""
    return f"""{name}_src AS ({source}),
{name}_tok AS (SELECT key, md5(unnest(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}]+'))) AS h
               FROM {name}_src WHERE text IS NOT NULL),
{name}_cnt AS (SELECT key, CAST(CAST(('0x' || substr(h, 1, 8)) AS UBIGINT) % {DIM} AS INTEGER) AS b,
                      sum(CASE WHEN substr(h, 9, 1) < '8' THEN 1 ELSE -1 END) AS v
               FROM {name}_tok GROUP BY ALL),
{name}_nrm AS (SELECT key, sqrt(sum(v * v)) AS n FROM {name}_cnt GROUP BY key),
{name}_vec AS (SELECT c.key, c.b, CAST(CAST(c.v / n.n AS FLOAT) AS DOUBLE) AS x
               FROM {name}_cnt c JOIN {name}_nrm n USING (key) WHERE n.n > 0 AND c.v <> 0),
{name}_keys AS (SELECT s.key, coalesce(sum(v.x * v.x), 0) AS s
                FROM (SELECT DISTINCT key FROM {name}_src WHERE text IS NOT NULL) s
                LEFT JOIN {name}_vec v USING (key) GROUP BY s.key)"""


def dense(name: str) -> str:
    """CTE ``<name>_dense(key, embedding FLOAT[])`` of the encoded keys."""
    return f"""{name}_dense AS (
    SELECT k.key, list(CAST(coalesce(v.x, 0) AS FLOAT) ORDER BY r.i) AS embedding
    FROM {name}_keys k CROSS JOIN range({DIM}) r(i)
    LEFT JOIN {name}_vec v ON v.key = k.key AND v.b = r.i
    GROUP BY k.key)"""


def distances(q: str, p: str, exclude_self: bool = False) -> str:
    """CTE ``dist(qk, pk, score)`` of every query key against every index key."""
    cond = "WHERE qk.key <> pk.key" if exclude_self else ""
    return f"""dots AS (SELECT a.key AS qk, c.key AS pk, sum(a.x * c.x) AS d
         FROM {q}_vec a JOIN {p}_vec c USING (b) GROUP BY ALL),
dist AS (SELECT qk.key AS qk, pk.key AS pk, qk.s + pk.s - 2 * coalesce(dots.d, 0) AS score
         FROM {q}_keys qk CROSS JOIN {p}_keys pk
         LEFT JOIN dots ON dots.qk = qk.key AND dots.pk = pk.key {cond})"""


def ranked(limit: str = "5") -> str:
    return f""", ranked AS (SELECT qk, pk, score,
           CAST(row_number() OVER (PARTITION BY qk ORDER BY round(score, 9), pk) AS INTEGER) AS rank
    FROM dist)
SELECT * FROM ranked WHERE rank <= {limit}"""


def with_(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


PRODUCT_SOURCE = "SELECT product_id AS key, product_text AS text FROM products"
QUERY_SOURCE = "SELECT query_id AS key, query AS text FROM search_queries"

GRADE = "CAST(CASE WHEN lower(label) = 'exact' THEN 1.0 WHEN lower(label) = 'partial' THEN 0.75 ELSE 0.0 END AS DOUBLE)"

LABEL_GRADES = with_(JUDGMENTS) + "SELECT id, query_id, product_id, label, grade AS label_score FROM judgments"

CATALOG_INGEST = f"SELECT id, query_id, product_id, label, {GRADE} AS label_score FROM relevance_judgments"

PRODUCT_TEXTS = with_(PRODUCTS) + "SELECT product_id, product_name, product_text FROM products"

JUDGED_PAIRS = with_(PRODUCTS, JUDGMENTS, PAIRS) + (
    "SELECT id, query_id, query, product_id, product_name, product_text, score FROM pairs"
)

JUDGMENT_QUARANTINE = with_(JUDGMENTS) + """SELECT id, query_id, product_id, label, reason FROM (
    SELECT j.*, CASE
        WHEN j.query_id IS NULL OR j.product_id IS NULL THEN 'null_key'
        WHEN NOT EXISTS (SELECT 1 FROM search_queries q WHERE q.query_id = j.query_id) THEN 'unknown_query'
        WHEN NOT EXISTS (SELECT 1 FROM product_catalog p WHERE p.product_id = j.product_id) THEN 'unknown_product'
        WHEN coalesce(lower(j.label) NOT IN ('exact', 'partial', 'irrelevant'), TRUE) THEN 'bad_label'
    END AS reason FROM judgments j) t WHERE reason IS NOT NULL"""

CATALOG_VALIDATION = """WITH per_id AS (
    SELECT product_id, count(*) AS n_rows, any_value(coalesce(product_description, product_name)) AS product_text,
           bool_or(coalesce(product_description, product_name) IS NULL) AS missing
    FROM product_catalog GROUP BY product_id)
SELECT product_id, n_rows, missing AS text_missing,
       coalesce(NOT missing AND regexp_matches(product_text, '^[\\s\\p{Z}\\x0B]*$'), FALSE) AS text_blank
FROM per_id
WHERE n_rows > 1 OR missing OR coalesce(NOT missing AND regexp_matches(product_text, '^[\\s\\p{Z}\\x0B]*$'), FALSE)"""

DUPLICATE_PRODUCT_TEXTS = with_(PRODUCTS) + """SELECT product_text, count(*) AS n_products, min(product_id) AS min_product_id
FROM products WHERE product_text IS NOT NULL GROUP BY product_text HAVING count(*) >= 2"""

CONFLICTING_JUDGMENTS = with_(JUDGMENTS) + """SELECT query_id, product_id, count(DISTINCT id) AS n_judgments,
       min(grade) AS min_grade, max(grade) AS max_grade
FROM judgments WHERE query_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY query_id, product_id HAVING min(grade) < max(grade)"""

UNJUDGED_PRODUCTS = with_(PRODUCTS) + """SELECT product_id, product_name, product_class FROM products p
WHERE product_text IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM relevance_judgments j JOIN search_queries q ON q.query_id = j.query_id
    WHERE j.product_id = p.product_id)"""

JUDGMENT_SUMMARY_BY_QUERY = with_(PRODUCTS, JUDGMENTS, PAIRS) + """SELECT query_id, count(*) AS n_pairs,
       count(DISTINCT product_id) AS n_products,
       count(*) FILTER (WHERE score = 1.0) AS n_exact,
       count(*) FILTER (WHERE score = 0.75) AS n_partial,
       count(*) FILTER (WHERE score = 0.0) AS n_zero
FROM pairs GROUP BY query_id"""

_UPSERT_COLS = ("product_id, product_name, product_class, category_hierarchy, product_description, "
                "product_features, rating_count, average_rating, review_count")

CATALOG_UPSERT = f"""WITH images AS (
    SELECT {_UPSERT_COLS}, CAST(NULL AS TIMESTAMPTZ) AS updated_at, CAST(NULL AS BIGINT) AS update_id
    FROM (SELECT DISTINCT ON (product_id) * FROM product_catalog)
    UNION ALL
    SELECT {_UPSERT_COLS}, updated_at, update_id FROM (SELECT DISTINCT ON (update_id) * FROM catalog_updates)),
latest AS (
    SELECT *, row_number() OVER (PARTITION BY product_id
        ORDER BY updated_at DESC NULLS LAST, update_id DESC NULLS LAST) AS rn FROM images)
SELECT {_UPSERT_COLS}, updated_at, update_id FROM latest WHERE rn = 1"""

PRODUCT_DOCUMENTS = with_(PRODUCTS) + """SELECT product_id AS id, product_text AS text,
       {'product_id': product_id, 'product_name': product_name} AS metadata
FROM products WHERE product_text IS NOT NULL"""

QUERIES_TSV_SCAN = """SELECT query_id, nullif(query, '') AS query, nullif(query_class, '') AS query_class FROM search_queries"""

JUDGMENTS_TSV_SCAN = """SELECT id, query_id, product_id, nullif(label, '') AS label FROM relevance_judgments
UNION ALL SELECT NULL, 1, 2, 'Exact'
UNION ALL SELECT 7, 1, NULL, NULL
UNION ALL SELECT 8, 1, 2, 'Exact'"""

INDEX_ROWS = with_(PRODUCTS, encode("p", PRODUCT_SOURCE), dense("p")) + """SELECT p.product_id, p.product_name, p.product_text, d.embedding
FROM products p JOIN p_dense d ON d.key = p.product_id"""

QUERY_EMBEDDING = with_(encode("q", QUERY_SOURCE), dense("q")) + """SELECT s.query_id, d.embedding
FROM search_queries s LEFT JOIN q_dense d ON d.key = s.query_id"""

DOCUMENT_EMBEDDING = with_(encode("d", "SELECT doc_id AS key, text FROM documents"), dense("d")) + """SELECT s.doc_id, x.embedding
FROM documents s LEFT JOIN d_dense x ON x.key = s.doc_id"""

BATCH_QUERY_SEARCH = with_(
    PRODUCTS, encode("q", QUERY_SOURCE), encode("p", PRODUCT_SOURCE), distances("q", "p")
) + ranked().replace("SELECT * FROM ranked", "SELECT qk AS query_id, rank, pk AS product_id, score FROM ranked")


def single_search(text: str, k: int = 5) -> str:
    literal = text.replace("'", "''")
    body = with_(
        PRODUCTS, encode("q", f"SELECT 0 AS key, '{literal}' AS text"), encode("p", PRODUCT_SOURCE), distances("q", "p")
    ) + ranked(str(k))
    return f"""SELECT r.rank, r.pk AS product_id, p.product_name, p.product_text AS product_description, r.score
FROM ({body}) r JOIN ({with_(PRODUCTS)} SELECT * FROM products) p ON p.product_id = r.pk"""


def document_search_sql(text: str, k: int = 5) -> str:
    literal = text.replace("'", "''")
    body = with_(
        encode("q", f"SELECT 0 AS key, '{literal}' AS text"),
        encode("p", "SELECT doc_id AS key, text FROM documents"),
        distances("q", "p"),
    ) + ranked(str(k))
    return f"SELECT rank, pk AS doc_id, score FROM ({body}) r"


REQUEST_BATCH_SEARCH = with_(
    PRODUCTS,
    "reqs AS (SELECT DISTINCT ON (request_id) request_id, query, coalesce(k, 5) AS k FROM search_requests WHERE query IS NOT NULL)",
    encode("q", "SELECT DISTINCT hash(query) AS key, query AS text FROM reqs"),
    encode("p", PRODUCT_SOURCE),
    distances("q", "p"),
    """ranked AS (SELECT qk, pk, score,
           CAST(row_number() OVER (PARTITION BY qk ORDER BY round(score, 9), pk) AS INTEGER) AS rank FROM dist
           QUALIFY rank <= (SELECT max(k) FROM reqs))""",
) + """SELECT r.request_id, x.rank, x.pk AS product_id, x.score
FROM reqs r JOIN ranked x ON x.qk = hash(r.query) WHERE x.rank <= r.k"""

SIMILAR_PRODUCTS_TOP5 = with_(
    PRODUCTS, encode("p", PRODUCT_SOURCE), distances("p", "p", exclude_self=True)
) + ranked().replace("SELECT * FROM ranked", "SELECT qk AS product_id, rank, pk AS neighbor_id, score FROM ranked")

EMBEDDINGS_KNN_TOP5 = """WITH e AS (SELECT vec_id, embedding FROM embeddings WHERE embedding IS NOT NULL),
dist AS (SELECT a.vec_id AS qk, b.vec_id AS pk,
                list_sum(list_transform(list_zip(a.embedding, b.embedding),
                         lambda t: (CAST(t[1] AS DOUBLE) - CAST(t[2] AS DOUBLE)) ** 2)) AS score
         FROM e a CROSS JOIN e b)
""" + ranked().replace("SELECT * FROM ranked", "SELECT qk AS vec_id, rank, pk AS neighbor_id, score FROM ranked")

PAIR_COSINE_CTES = [
    PRODUCTS,
    JUDGMENTS,
    PAIRS,
    encode("q", "SELECT DISTINCT query AS key, query AS text FROM pairs WHERE query IS NOT NULL AND product_text IS NOT NULL"),
    encode("p", "SELECT DISTINCT product_text AS key, product_text AS text FROM pairs WHERE query IS NOT NULL AND product_text IS NOT NULL"),
    """pair_dot AS (SELECT a.key AS qk, c.key AS pk, sum(a.x * c.x) AS d FROM q_vec a JOIN p_vec c USING (b)
                 WHERE (a.key, c.key) IN (SELECT (query, product_text) FROM pairs) GROUP BY ALL)""",
    """scored AS (SELECT pr.id, pr.query_id, pr.product_id, pr.query_class, pr.score,
           coalesce(dd.d, 0) / (greatest(sqrt(qk.s), 1e-12) * greatest(sqrt(pk.s), 1e-12)) AS cosine,
           qk.s + pk.s - 2 * coalesce(dd.d, 0) AS distance
    FROM pairs pr JOIN q_keys qk ON qk.key = pr.query JOIN p_keys pk ON pk.key = pr.product_text
    LEFT JOIN pair_dot dd ON dd.qk = pr.query AND dd.pk = pr.product_text)""",
]

PEARSON = ("CASE WHEN count(*) >= 2 AND min(cosine) < max(cosine) AND min(score) < max(score) "
           "THEN covar_pop(cosine, score) / nullif(stddev_pop(cosine) * stddev_pop(score), 0) END")

PAIR_COSINES = with_(*PAIR_COSINE_CTES) + "SELECT id, query_id, product_id, cosine, score FROM scored"
PAIR_DISTANCES = with_(*PAIR_COSINE_CTES) + "SELECT id, query_id, product_id, distance FROM scored"
MEAN_COSINE = with_(*PAIR_COSINE_CTES) + "SELECT avg(cosine) AS cos_sim, count(*) AS n_pairs FROM scored"
RELEVANCE_CORRELATION = with_(*PAIR_COSINE_CTES) + f"SELECT {PEARSON} AS corr_coef, count(*) AS n_pairs FROM scored"
ENCODER_EVALUATION = with_(*PAIR_COSINE_CTES) + f"SELECT avg(cosine) AS cos_sim, {PEARSON} AS corr_coef, count(*) AS n_pairs FROM scored"
EVALUATION_BY_QUERY_CLASS = with_(*PAIR_COSINE_CTES) + (
    f"SELECT query_class, avg(cosine) AS cos_sim, {PEARSON} AS corr_coef, count(*) AS n_pairs FROM scored GROUP BY query_class"
)
EVALUATION_BY_LABEL = with_(*PAIR_COSINE_CTES) + "SELECT score, count(*) AS n_pairs, avg(cosine) AS mean_cosine FROM scored GROUP BY score"
COSINE_LOSS = with_(*PAIR_COSINE_CTES) + "SELECT avg((cosine - score) ** 2) AS loss, count(*) AS n_pairs FROM scored"

TRAINING_EXAMPLES = with_(PRODUCTS, JUDGMENTS, PAIRS) + """SELECT id, query AS text_a, product_text AS text_b, score AS label
FROM pairs WHERE query IS NOT NULL AND product_text IS NOT NULL"""

SEARCH_QUALITY_AT_5 = with_(
    PRODUCTS, JUDGMENTS, encode("q", QUERY_SOURCE), encode("p", PRODUCT_SOURCE), distances("q", "p"),
    """ranked AS (SELECT qk, pk, row_number() OVER (PARTITION BY qk ORDER BY round(score, 9), pk) AS rank FROM dist
                QUALIFY rank <= 5)""",
    "grades AS (SELECT query_id, product_id, avg(grade) AS grade FROM judgments GROUP BY ALL)",
) + """SELECT r.qk AS query_id, CAST(count(*) AS INTEGER) AS hits, CAST(count(g.grade) AS INTEGER) AS judged_hits,
       avg(coalesce(g.grade, 0)) AS mean_grade
FROM ranked r LEFT JOIN grades g ON g.query_id = r.qk AND g.product_id = r.pk GROUP BY r.qk"""

SUPPLIED = """sp AS (SELECT product_id, embedding FROM product_vectors WHERE embedding IS NOT NULL AND len(embedding) = 64),
sq AS (SELECT query_id, embedding FROM query_vectors WHERE embedding IS NOT NULL AND len(embedding) = 64)"""

SUPPLIED_VECTOR_LOOKUP = with_(PRODUCTS, SUPPLIED) + """SELECT p.product_id, sp.embedding
FROM products p LEFT JOIN sp USING (product_id) WHERE p.product_text IS NOT NULL"""

SUPPLIED_VECTOR_INDEX = with_(PRODUCTS, SUPPLIED) + """SELECT p.product_id, p.product_name, p.product_text, sp.embedding
FROM products p JOIN sp USING (product_id) WHERE p.product_text IS NOT NULL"""

_SQ_DIST = """list_sum(list_transform(list_zip(a.embedding, b.embedding),
                 lambda t: (CAST(t[1] AS DOUBLE) - CAST(t[2] AS DOUBLE)) ** 2))"""

SUPPLIED_VECTOR_SEARCH = with_(
    PRODUCTS, SUPPLIED,
    f"""dist AS (SELECT a.query_id AS qk, b.product_id AS pk, {_SQ_DIST} AS score
         FROM sq a JOIN search_queries s USING (query_id) CROSS JOIN
              (SELECT sp.* FROM sp JOIN products p USING (product_id) WHERE p.product_text IS NOT NULL) b)""",
) + ranked().replace("SELECT * FROM ranked", "SELECT qk AS query_id, rank, pk AS product_id, score FROM ranked")

_SUP_COS = """list_dot_product(CAST(a.embedding AS DOUBLE[]), CAST(b.embedding AS DOUBLE[]))
      / (greatest(sqrt(list_dot_product(CAST(a.embedding AS DOUBLE[]), CAST(a.embedding AS DOUBLE[]))), 1e-12)
         * greatest(sqrt(list_dot_product(CAST(b.embedding AS DOUBLE[]), CAST(b.embedding AS DOUBLE[]))), 1e-12))"""

SUPPLIED_VECTOR_EVALUATION = with_(
    PRODUCTS, JUDGMENTS, PAIRS, SUPPLIED,
    f"""scored AS (SELECT pr.score, {_SUP_COS} AS cosine
       FROM pairs pr JOIN sq a ON a.query_id = pr.query_id JOIN sp b ON b.product_id = pr.product_id)""",
) + f"SELECT avg(cosine) AS cos_sim, {PEARSON} AS corr_coef, count(*) AS n_pairs FROM scored"

_LATEST_UPDATES = """latest_upd AS (
    SELECT *, coalesce(product_description, product_name) AS product_text FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC, update_id DESC) AS rn
        FROM (SELECT DISTINCT ON (update_id) * FROM catalog_updates)) WHERE rn = 1)"""

MERGED = f"""merged AS ({CATALOG_UPSERT}),
merged_text AS (SELECT product_id, product_name, coalesce(product_description, product_name) AS product_text FROM merged)"""

INDEX_INCREMENTAL_REFRESH = with_(
    MERGED, encode("m", "SELECT product_id AS key, product_text AS text FROM merged_text"), dense("m")
) + """SELECT t.product_id, t.product_name, t.product_text, d.embedding
FROM merged_text t JOIN m_dense d ON d.key = t.product_id"""

INDEX_APPEND_NEW_ONLY = with_(
    PRODUCTS, _LATEST_UPDATES,
    """rows AS (SELECT product_id, product_name, product_text FROM products WHERE product_text IS NOT NULL
            UNION ALL
            SELECT product_id, product_name, product_text FROM latest_upd
            WHERE product_text IS NOT NULL AND product_id NOT IN
                  (SELECT product_id FROM products WHERE product_text IS NOT NULL))""",
    encode("r", "SELECT product_id AS key, product_text AS text FROM rows"), dense("r"),
) + "SELECT t.product_id, t.product_name, t.product_text, d.embedding FROM rows t JOIN r_dense d ON d.key = t.product_id"

INDEX_PLAIN_APPEND = with_(
    PRODUCTS,
    """rows AS (SELECT product_id, product_name, product_text FROM products WHERE product_text IS NOT NULL
            UNION ALL
            SELECT product_id, product_name, coalesce(product_description, product_name) AS product_text
            FROM (SELECT DISTINCT ON (update_id) * FROM catalog_updates)
            WHERE coalesce(product_description, product_name) IS NOT NULL)""",
    encode("r", "SELECT DISTINCT product_text AS key, product_text AS text FROM rows"), dense("r"),
) + "SELECT t.product_id, t.product_name, t.product_text, d.embedding FROM rows t JOIN r_dense d ON d.key = t.product_text"

STREAMING_JUDGMENT_INGEST = LABEL_GRADES

REQUEST_VOLUME_BY_HOUR = """SELECT date_trunc('hour', requested_at) AS hour_start, count(DISTINCT request_id) AS n_requests
FROM search_requests GROUP BY 1"""

BASE_BUILD_JOB = ENCODER_EVALUATION

# The free-text searches answered by the single-search queries.
PRODUCT_QUERY = "accent chair"
DOCUMENT_QUERY = "data privacy"

ORACLES: dict[str, str] = {
    "product_search_top5": single_search(PRODUCT_QUERY),
    "document_search": document_search_sql(DOCUMENT_QUERY),
    "catalog_ingest": CATALOG_INGEST,
    "queries_tsv_scan": QUERIES_TSV_SCAN,
    "judgments_tsv_scan": JUDGMENTS_TSV_SCAN,
    "label_grades": LABEL_GRADES,
    "product_texts": PRODUCT_TEXTS,
    "judged_pairs": JUDGED_PAIRS,
    "judgment_quarantine": JUDGMENT_QUARANTINE,
    "catalog_validation": CATALOG_VALIDATION,
    "duplicate_product_texts": DUPLICATE_PRODUCT_TEXTS,
    "conflicting_judgments": CONFLICTING_JUDGMENTS,
    "unjudged_products": UNJUDGED_PRODUCTS,
    "judgment_summary_by_query": JUDGMENT_SUMMARY_BY_QUERY,
    "catalog_upsert": CATALOG_UPSERT,
    "streaming_catalog_upsert": CATALOG_UPSERT,
    "index_incremental_refresh": INDEX_INCREMENTAL_REFRESH,
    "streaming_index_append": INDEX_INCREMENTAL_REFRESH,
    "query_embedding": QUERY_EMBEDDING,
    "document_embedding": DOCUMENT_EMBEDDING,
    "batch_query_search": BATCH_QUERY_SEARCH,
    "request_batch_search": REQUEST_BATCH_SEARCH,
    "similar_products_top5": SIMILAR_PRODUCTS_TOP5,
    "embeddings_knn_top5": EMBEDDINGS_KNN_TOP5,
    "pair_cosines": PAIR_COSINES,
    "pair_distances": PAIR_DISTANCES,
    "mean_cosine": MEAN_COSINE,
    "relevance_correlation": RELEVANCE_CORRELATION,
    "encoder_evaluation": ENCODER_EVALUATION,
    "evaluation_by_query_class": EVALUATION_BY_QUERY_CLASS,
    "evaluation_by_label": EVALUATION_BY_LABEL,
    "cosine_loss": COSINE_LOSS,
    "search_quality_at_5": SEARCH_QUALITY_AT_5,
    "supplied_vector_lookup": SUPPLIED_VECTOR_LOOKUP,
    "supplied_vector_index": SUPPLIED_VECTOR_INDEX,
    "supplied_vector_search": SUPPLIED_VECTOR_SEARCH,
    "supplied_vector_evaluation": SUPPLIED_VECTOR_EVALUATION,
    "streaming_judgment_ingest": STREAMING_JUDGMENT_INGEST,
}
