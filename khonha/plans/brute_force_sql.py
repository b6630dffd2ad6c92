"""Brute-force SQL statements of what the search jobs compute, for DuckDB.

Each statement reads the raw input tables by name and states the result of
one job without any of the job's blocking or pruning: every query meets
every corpus row.  The test suite runs them in DuckDB and compares.
"""

# Sellable catalog: the latest qualifying row per product id.
ELIGIBLE_CTE = """
eligible AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC) AS rn
    FROM product_catalog
    WHERE product_photo IS NOT NULL AND product_price > 0)
  WHERE rn = 1
)"""

# Signed trigram hashing of every text in the CTE named {texts}: one row per
# (text, bucket) with a non-zero sum, plus squared norms per text.
HASH_VECTOR_CTE = """
grams_{name} AS (
  SELECT text, unnest(list_transform(
           range(1, length(' ' || lower(text) || ' ') - 1),
           lambda i: substring(' ' || lower(text) || ' ', i, 3))) AS g
  FROM (SELECT DISTINCT text FROM {texts} WHERE text IS NOT NULL)
),
hv_{name} AS (
  SELECT text, h % 64 AS b, sum(CASE WHEN h % 128 < 64 THEN 1 ELSE -1 END) AS v
  FROM (SELECT text, ('0x' || substr(md5(g), 1, 8))::BIGINT AS h FROM grams_{name})
  GROUP BY text, b
),
n2_{name} AS (SELECT text, sum(v * v) AS n2 FROM hv_{name} GROUP BY text)"""


def hash_vectors(name: str, texts: str) -> str:
    return HASH_VECTOR_CTE.format(name=name, texts=texts)


# All-pairs cosine of query texts {q} against corpus {c} (cid, text), ranked.
TOP_K_CTE = """
dots_{name} AS (
  SELECT a.text AS qtext, b.text AS ctext, sum(a.v * b.v) AS dot
  FROM hv_{q} a JOIN hv_{c} b ON a.b = b.b
  GROUP BY 1, 2
),
scored_{name} AS (
  SELECT q.text AS qtext, c.cid,
         CASE WHEN coalesce(nq.n2, 0) = 0 OR coalesce(nc.n2, 0) = 0 THEN 0.0
              ELSE coalesce(d.dot, 0)::DOUBLE / sqrt((nq.n2 * nc.n2)::DOUBLE) END AS score
  FROM (SELECT DISTINCT text FROM {qtexts} WHERE text IS NOT NULL) q
  CROSS JOIN {corpus} c
  LEFT JOIN dots_{name} d ON d.qtext = q.text AND d.ctext = c.text
  LEFT JOIN n2_{q} nq ON nq.text = q.text
  LEFT JOIN n2_{c} nc ON nc.text = c.text
),
ranked_{name} AS (
  SELECT * FROM (
    SELECT qtext, cid, score,
           row_number() OVER (PARTITION BY qtext ORDER BY score DESC, cid) AS rank
    FROM scored_{name})
  WHERE rank <= {k}
)"""


def top_k(name: str, q: str, c: str, qtexts: str, corpus: str, k: int) -> str:
    return TOP_K_CTE.format(name=name, q=q, c=c, qtexts=qtexts, corpus=corpus, k=k)


def _keyword_report(corpus_text: str) -> str:
    return f"""
WITH {ELIGIBLE_CTE},
kw AS (
  SELECT row_number() OVER (ORDER BY source_no, row_no) - 1 AS qid, keyword AS text
  FROM keyword_lists
),
corpus AS ({corpus_text}),
{hash_vectors('q', 'kw')},
{hash_vectors('c', 'corpus')},
{top_k('s', 'q', 'c', 'kw', 'corpus', 10)}
SELECT kw.qid::BIGINT AS "index", kw.text AS keyword,
       coalesce(list(r.cid::BIGINT ORDER BY r.rank) FILTER (WHERE r.cid IS NOT NULL), [])
         AS corpus_ids,
       coalesce(list(r.score ORDER BY r.rank) FILTER (WHERE r.cid IS NOT NULL), [])
         AS scores,
       coalesce(list(e.product_name_th ORDER BY r.rank) FILTER (WHERE r.cid IS NOT NULL), [])
         AS product_name_ths,
       coalesce(list(e.merchant_id::BIGINT ORDER BY r.rank) FILTER (WHERE r.cid IS NOT NULL), [])
         AS merchant_ids
FROM kw
LEFT JOIN ranked_s r ON r.qtext = kw.text
LEFT JOIN eligible e ON e.product_id = r.cid
WHERE kw.text IS NOT NULL
GROUP BY kw.qid, kw.text
"""


# For every keyword row, the ten best sellable products by raw Thai name.
KEYWORD_NAME_REPORT_SQL = _keyword_report(
    "SELECT product_id AS cid, product_name_th AS text FROM eligible "
    "WHERE product_name_th IS NOT NULL")


# For every keyword row, the ten best sellable products by cleaned prompt.
PROMPT_TEXT = """
'This product is ' || coalesce(product_name_th, 'None')
|| CASE WHEN coalesce(product_name_en, '') <> '' THEN ' or ' || product_name_en ELSE '' END
|| CASE WHEN coalesce(product_description_th, '') <> '' OR coalesce(product_description_en, '') <> ''
        THEN ' have the following description ' || concat_ws(' or ',
             nullif(product_description_th, ''), nullif(product_description_en, ''))
        ELSE '' END
|| '.'"""

CLEAN_PATTERN = ("[^A-Za-z1-9 \\x{0E01}-\\x{0E25}\\x{0E27}-\\x{0E3A}"
                 "\\x{0E40}-\\x{0E4D}\\x{2018}\\x{2019}\\x{FEFF}]")


def clean(expr: str) -> str:
    return f"regexp_replace({expr}, '{CLEAN_PATTERN}', '', 'g')"


KEYWORD_PROMPT_REPORT_SQL = _keyword_report(
    f"SELECT product_id AS cid, {clean(PROMPT_TEXT)} AS text FROM eligible")

ELIGIBLE_PRODUCTS_SQL = f"""
WITH {ELIGIBLE_CTE}
SELECT product_id, merchant_id, product_name_en, product_name_th, product_description_th,
       product_description_en, product_photo
FROM eligible"""

DISTINCT_PRODUCTS_SQL = """
SELECT DISTINCT product_id, merchant_id, product_name_en, product_name_th,
       product_description_th, product_description_en, product_photo
FROM product_catalog WHERE product_photo IS NOT NULL AND product_price > 0"""

CORPUS_NAMES_SQL = f"""
WITH {ELIGIBLE_CTE}
SELECT product_id::VARCHAR AS cid, product_name_th AS text FROM eligible
WHERE product_name_th IS NOT NULL"""

CORPUS_PROMPTS_SQL = f"""
WITH {ELIGIBLE_CTE}
SELECT product_id::VARCHAR AS cid, {clean(PROMPT_TEXT)} AS text FROM eligible"""

CLEAN_NAMES_SQL = f"""
SELECT name, {clean('name')} AS cleaned
FROM (SELECT DISTINCT product_name_th AS name FROM product_catalog
      WHERE product_name_th IS NOT NULL)"""

PRODUCT_PROMPTS_SQL = f"""
SELECT product_id, updated_at, {PROMPT_TEXT} AS prompt
FROM (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id, updated_at) AS rn
        FROM product_catalog) WHERE rn = 1)"""

JOINED_LOG_CTE = """
joined AS (
  SELECT l.search_term, p.product_id, p.product_name_en, p.product_name_th, l.shop_name
  FROM search_history l JOIN product_catalog p ON TRY_CAST(l.menu_id AS BIGINT) = p.product_id
)"""

INTERACTIONS_CTE = JOINED_LOG_CTE + f""",
cleaned AS (
  SELECT search_term, product_id::VARCHAR AS product_id, product_name_en, product_name_th,
         shop_name,
         {clean("nullif(product_name_th, '')")} AS c_product_name_th,
         {clean("nullif(product_name_en, '')")} AS c_product_name_en
  FROM joined WHERE product_name_th IS NOT NULL
),
interactions AS (SELECT DISTINCT * FROM cleaned),
sets AS (
  SELECT search_term, list_sort(list(DISTINCT product_id::BIGINT)) AS product_ids,
         count(*) AS count
  FROM interactions WHERE search_term IS NOT NULL
  GROUP BY search_term HAVING count(*) >= 10
),
qrels AS (
  SELECT row_number() OVER (ORDER BY search_term) - 1 AS qid, search_term AS text,
         product_ids, count, len(product_ids) AS n_relevant
  FROM sets
),
judged AS (SELECT qid, unnest(product_ids) AS pid FROM qrels)"""

JOIN_SEARCH_LOG_SQL = f"WITH {JOINED_LOG_CTE} SELECT * FROM joined"

TRAINING_PAIRS_CTE = """
pairs AS (
  SELECT l.search_term AS anchor, p.product_name_th AS positive, p.product_id
  FROM search_history l JOIN product_catalog p ON l.menu_id = p.product_id::VARCHAR
)"""

TRAINING_PAIRS_SQL = f"WITH {TRAINING_PAIRS_CTE} SELECT * FROM pairs"

CLEAN_INTERACTIONS_SQL = f"WITH {INTERACTIONS_CTE} SELECT * FROM cleaned"

DISTINCT_INTERACTIONS_SQL = f"WITH {INTERACTIONS_CTE} SELECT * FROM interactions"

IMPLICATION_FLAGS_SQL = f"""
WITH {INTERACTIONS_CTE}
SELECT search_term, product_id, product_name_th, shop_name,
       CASE WHEN search_term IS NOT NULL AND contains(product_name_th, search_term)
            THEN 1 ELSE 0 END AS implication_flag
FROM interactions"""

SHOP_FLAGS_SQL = f"""
WITH {INTERACTIONS_CTE}
SELECT search_term, product_id, shop_name,
       CASE WHEN search_term IS NOT DISTINCT FROM shop_name THEN 1 ELSE 0 END
         AS search_shop_flag
FROM interactions"""

COUNT_SHOP_SEARCHES_SQL = f"""
WITH {INTERACTIONS_CTE}
SELECT coalesce(sum(CASE WHEN search_term IS NOT DISTINCT FROM shop_name THEN 1 ELSE 0 END),
                0)::BIGINT AS n
FROM interactions"""

RELEVANCE_SETS_SQL = f"WITH {INTERACTIONS_CTE} SELECT * FROM sets"

BUILD_QRELS_SQL = f"""
WITH {INTERACTIONS_CTE}
SELECT qid::BIGINT AS qid, text, n_relevant::BIGINT AS n_relevant FROM qrels"""

BUILD_EVAL_SET_SQL = f"""
WITH {INTERACTIONS_CTE}
SELECT qid::BIGINT AS qid, text AS search_term, unnest(product_ids)::VARCHAR AS cid, count
FROM qrels"""

ASSIGN_QUERY_IDS_SQL = """
SELECT search_term, (row_number() OVER (ORDER BY search_term) - 1)::BIGINT AS qid
FROM (SELECT DISTINCT search_term FROM search_history WHERE search_term IS NOT NULL)"""

MERGE_KEYWORDS_SQL = """
SELECT (row_number() OVER (ORDER BY source_no, row_no) - 1)::BIGINT AS qid,
       source_no, row_no, keyword
FROM keyword_lists"""

COUNT_DISTINCT_KEYWORDS_SQL = """
SELECT count(*)::BIGINT AS n FROM (SELECT DISTINCT keyword FROM keyword_lists)"""

ANCHOR_GROUPS_CTE = TRAINING_PAIRS_CTE + """,
groups AS (
  SELECT anchor, list_sort(list(DISTINCT product_id)) AS product_ids, count(*) AS count,
         list_sort(list(DISTINCT positive) FILTER (WHERE positive IS NOT NULL)) AS positives
  FROM pairs WHERE anchor IS NOT NULL
  GROUP BY anchor HAVING count(*) > 1 AND anchor <> ' '
)"""

ANCHOR_GROUPS_SQL = f"""
WITH {ANCHOR_GROUPS_CTE}
SELECT anchor, product_ids, count, coalesce(positives, []) AS positives FROM groups"""

UNREACHABLE_SQL = f"""
WITH {ELIGIBLE_CTE}, {INTERACTIONS_CTE}
SELECT j.qid::BIGINT AS qid, count(*)::BIGINT AS n_relevant,
       count(*) FILTER (WHERE e.product_id IS NULL)::BIGINT AS n_unreachable
FROM judged j
LEFT JOIN (SELECT product_id FROM eligible WHERE product_name_th IS NOT NULL) e
  ON e.product_id = j.pid
GROUP BY j.qid"""

TRAIN_EVAL_OVERLAP_SQL = f"""
WITH {ANCHOR_GROUPS_CTE}, {INTERACTIONS_CTE}
SELECT (SELECT count(*) FROM groups)::BIGINT AS anchors,
       (SELECT count(*) FROM qrels)::BIGINT AS eval_terms,
       (SELECT count(*) FROM groups g JOIN qrels q ON g.anchor = q.text)::BIGINT AS shared"""


def _vector_list(name: str, texts: str) -> str:
    """Dense 64-element FLOAT lists for the texts of ``texts`` (after hv_{name})."""
    return f"""
vec_{name} AS (
  SELECT t.text, list(coalesce(h.v, 0)::FLOAT ORDER BY b.b) AS vector
  FROM (SELECT DISTINCT text FROM {texts} WHERE text IS NOT NULL) t
  CROSS JOIN range(64) AS b(b)
  LEFT JOIN hv_{name} h ON h.text = t.text AND h.b = b.b
  GROUP BY t.text
)"""


_NAME_CORPUS = ("corpus AS (SELECT product_id AS cid, product_name_th AS text FROM eligible "
                "WHERE product_name_th IS NOT NULL)")

_KEYWORD_HITS = f"""
WITH {ELIGIBLE_CTE},
kw AS (
  SELECT row_number() OVER (ORDER BY source_no, row_no) - 1 AS qid, keyword AS text
  FROM keyword_lists
),
{_NAME_CORPUS},
{hash_vectors('q', 'kw')},
{hash_vectors('c', 'corpus')},
{top_k('s', 'q', 'c', 'kw', 'corpus', 10)},
hits AS (
  SELECT kw.qid::BIGINT AS qid, r.rank::INTEGER AS rank, r.cid::BIGINT AS cid, r.score
  FROM kw JOIN ranked_s r ON r.qtext = kw.text
)"""

SEMANTIC_SEARCH_SQL = _KEYWORD_HITS + "\nSELECT qid, rank, cid, score FROM hits"

ENRICH_HITS_SQL = _KEYWORD_HITS + """
SELECT h.qid, h.cid, h.rank, h.score, e.product_name_th, e.merchant_id
FROM hits h LEFT JOIN eligible e ON e.product_id = h.cid"""

ATTACH_QUERIES_SQL = _KEYWORD_HITS + """
SELECT h.qid, kw.text AS keyword, h.rank, h.cid, h.score
FROM hits h LEFT JOIN kw ON kw.qid = h.qid"""

COLLECT_RESULTS_SQL = _KEYWORD_HITS + """
SELECT h.qid, list(h.cid ORDER BY h.rank) AS corpus_ids, list(h.score ORDER BY h.rank) AS scores,
       list(e.product_name_th ORDER BY h.rank) AS product_name_ths,
       list(e.merchant_id::BIGINT ORDER BY h.rank) AS merchant_ids
FROM hits h LEFT JOIN eligible e ON e.product_id = h.cid
GROUP BY h.qid"""

EMBED_COLUMN_SQL = f"""
WITH names AS (SELECT DISTINCT product_name_th AS text FROM product_catalog
               WHERE product_name_th IS NOT NULL),
{hash_vectors('n', 'names')},
{_vector_list('n', 'names')}
SELECT text, vector FROM vec_n"""

EMBED_REQUESTS_SQL = f"""
WITH {hash_vectors('r', 'embedding_requests')},
{_vector_list('r', 'embedding_requests')}
SELECT q.request_id, q.text, v.vector AS embeddings
FROM embedding_requests q LEFT JOIN vec_r v ON v.text = q.text"""

BACKFILL_SQL = f"""
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC) AS rn
    FROM product_catalog) WHERE rn = 1
),
names AS (
  SELECT nullif(product_name_th, '') AS text FROM latest
  UNION SELECT nullif(product_name_en, '') FROM latest
),
{hash_vectors('n', 'names')},
{_vector_list('n', 'names')}
SELECT l.product_id, th.vector AS th_vector, en.vector AS en_vector
FROM latest l
LEFT JOIN vec_n th ON th.text = nullif(l.product_name_th, '')
LEFT JOIN vec_n en ON en.text = nullif(l.product_name_en, '')"""

USABLE_VECTORS_CTE = """
latest_vec AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, lang
                                 ORDER BY encoded_at DESC, vector DESC NULLS LAST) AS rn
    FROM product_vectors) WHERE rn = 1
),
usable AS (SELECT * FROM latest_vec WHERE vector IS NOT NULL AND len(vector) = 64)"""


def _cosine(a: str, b: str) -> str:
    return (f"CASE WHEN list_inner_product({a}::DOUBLE[], {a}::DOUBLE[]) = 0 "
            f"OR list_inner_product({b}::DOUBLE[], {b}::DOUBLE[]) = 0 THEN 0.0 "
            f"ELSE list_inner_product({a}::DOUBLE[], {b}::DOUBLE[]) / "
            f"sqrt(list_inner_product({a}::DOUBLE[], {a}::DOUBLE[]) * "
            f"list_inner_product({b}::DOUBLE[], {b}::DOUBLE[])) END")


COSINE_TOP_K_SQL = f"""
WITH {USABLE_VECTORS_CTE},
scored AS (
  SELECT q.product_id AS query_id, c.product_id AS cid, {_cosine('q.vector', 'c.vector')} AS score
  FROM (SELECT * FROM usable WHERE lang = 'en') q
  CROSS JOIN (SELECT * FROM usable WHERE lang = 'th') c
)
SELECT query_id, rank::INTEGER AS rank, cid, score FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, cid) AS rank
  FROM scored) WHERE rank <= 10"""

NAME_VECTOR_AGREEMENT_SQL = f"""
WITH {USABLE_VECTORS_CTE}
SELECT t.product_id, {_cosine('t.vector', 'e.vector')} AS score, t.encoded_at AS th_at,
       e.encoded_at AS en_at
FROM (SELECT * FROM usable WHERE lang = 'th') t
JOIN (SELECT * FROM usable WHERE lang = 'en') e ON e.product_id = t.product_id"""

VECTOR_COVERAGE_SQL = f"""
WITH {ELIGIBLE_CTE}, {USABLE_VECTORS_CTE},
flags AS (
  SELECT e.product_id,
         EXISTS (SELECT 1 FROM usable u WHERE u.product_id = e.product_id AND u.lang = 'th')
           AS has_th,
         EXISTS (SELECT 1 FROM usable u WHERE u.product_id = e.product_id AND u.lang = 'en')
           AS has_en
  FROM eligible e
)
SELECT * FROM flags WHERE NOT has_th OR NOT has_en"""

_EVAL_HITS = f"""
WITH {ELIGIBLE_CTE}, {INTERACTIONS_CTE},
{_NAME_CORPUS},
{hash_vectors('q', 'qrels')},
{hash_vectors('c', 'corpus')},
{top_k('e', 'q', 'c', 'qrels', 'corpus', 100)},
hits AS (SELECT q.qid, r.rank, r.cid FROM qrels q JOIN ranked_e r ON r.qtext = q.text),
rel AS (
  SELECT h.qid, h.rank, row_number() OVER (PARTITION BY h.qid ORDER BY h.rank) AS j
  FROM hits h JOIN judged g ON g.qid = h.qid AND g.pid = h.cid
),
per AS (
  SELECT q.qid, q.n_relevant AS r,
         count(x.rank) FILTER (WHERE x.rank <= 10) AS h10,
         min(x.rank) FILTER (WHERE x.rank <= 10) AS first10,
         coalesce(sum(1.0 / log2(x.rank + 1)) FILTER (WHERE x.rank <= 10), 0) AS dcg,
         coalesce(sum(x.j::DOUBLE / x.rank) FILTER (WHERE x.rank <= 100), 0) AS ap
  FROM qrels q LEFT JOIN rel x ON x.qid = q.qid
  GROUP BY q.qid, q.n_relevant
)"""


def _metric_sql(value: str) -> str:
    return _EVAL_HITS + f"\nSELECT qid::BIGINT AS qid, ({value})::DOUBLE AS value FROM per"


ACCURACY_SQL = _metric_sql("CASE WHEN h10 > 0 THEN 1.0 ELSE 0.0 END")
PRECISION_SQL = _metric_sql("h10 / 10.0")
RECALL_SQL = _metric_sql("h10::DOUBLE / r")
MRR_SQL = _metric_sql("CASE WHEN first10 IS NULL THEN 0.0 ELSE 1.0 / first10 END")
NDCG_SQL = _metric_sql(
    "dcg / list_sum(list_transform(range(1, least(10, r) + 1), lambda i: 1.0 / log2(i + 1)))")
MAP_SQL = _metric_sql("ap / least(100, r)")

LOG_SEARCH_REPORT_SQL = f"""
WITH {ELIGIBLE_CTE}, {INTERACTIONS_CTE},
{_NAME_CORPUS},
{hash_vectors('q', 'qrels')},
{hash_vectors('c', 'corpus')},
{top_k('e', 'q', 'c', 'qrels', 'corpus', 10)}
SELECT q.qid::BIGINT AS qid, q.text AS search_term,
       coalesce(list(r.cid::BIGINT ORDER BY r.rank) FILTER (WHERE r.cid IS NOT NULL), [])
         AS corpus_ids,
       coalesce(list(r.score ORDER BY r.rank) FILTER (WHERE r.cid IS NOT NULL), []) AS scores,
       coalesce(list(e.product_name_th ORDER BY r.rank) FILTER (WHERE r.cid IS NOT NULL), [])
         AS product_name_ths,
       coalesce(list(e.merchant_id::BIGINT ORDER BY r.rank) FILTER (WHERE r.cid IS NOT NULL), [])
         AS merchant_ids,
       q.product_ids AS logged_ids,
       count(r.cid) FILTER (WHERE list_contains(q.product_ids, r.cid))::INTEGER AS hits_relevant
FROM qrels q
LEFT JOIN ranked_e r ON r.qtext = q.text
LEFT JOIN eligible e ON e.product_id = r.cid
GROUP BY q.qid, q.text, q.product_ids"""

ATTACH_LOGGED_CHOICE_SQL = f"""
WITH {ELIGIBLE_CTE}, {INTERACTIONS_CTE},
{_NAME_CORPUS},
{hash_vectors('q', 'qrels')},
{hash_vectors('c', 'corpus')},
{top_k('e', 'q', 'c', 'qrels', 'corpus', 10)},
lists AS (
  SELECT q.qid, q.text, coalesce(list(r.cid::BIGINT ORDER BY r.rank)
                                 FILTER (WHERE r.cid IS NOT NULL), []) AS corpus_ids
  FROM qrels q LEFT JOIN ranked_e r ON r.qtext = q.text
  GROUP BY q.qid, q.text
)
SELECT l.qid::BIGINT AS qid, i.search_term, i.product_id, i.shop_name, l.corpus_ids,
       list_contains(l.corpus_ids, i.product_id::BIGINT) AS in_top
FROM interactions i JOIN lists l ON l.text = i.search_term"""

# Query name -> the statement that states its result.
ORACLES = {
    "search_report": KEYWORD_NAME_REPORT_SQL,
    "search_report_prompt": KEYWORD_PROMPT_REPORT_SQL,
    "eligible_products": ELIGIBLE_PRODUCTS_SQL,
    "distinct_products": DISTINCT_PRODUCTS_SQL,
    "build_corpus_names": CORPUS_NAMES_SQL,
    "build_corpus_prompts": CORPUS_PROMPTS_SQL,
    "clean_text": CLEAN_NAMES_SQL,
    "product_prompt": PRODUCT_PROMPTS_SQL,
    "join_search_log": JOIN_SEARCH_LOG_SQL,
    "training_pairs": TRAINING_PAIRS_SQL,
    "clean_interactions": CLEAN_INTERACTIONS_SQL,
    "distinct_interactions": DISTINCT_INTERACTIONS_SQL,
    "implication_flags": IMPLICATION_FLAGS_SQL,
    "shop_search_flags": SHOP_FLAGS_SQL,
    "count_shop_searches": COUNT_SHOP_SEARCHES_SQL,
    "relevance_sets": RELEVANCE_SETS_SQL,
    "build_qrels": BUILD_QRELS_SQL,
    "build_eval_set": BUILD_EVAL_SET_SQL,
    "assign_query_ids": ASSIGN_QUERY_IDS_SQL,
    "merge_keywords": MERGE_KEYWORDS_SQL,
    "count_distinct_keywords": COUNT_DISTINCT_KEYWORDS_SQL,
    "anchor_groups": ANCHOR_GROUPS_SQL,
    "unreachable_judgments": UNREACHABLE_SQL,
    "train_eval_overlap": TRAIN_EVAL_OVERLAP_SQL,
    "semantic_search": SEMANTIC_SEARCH_SQL,
    "enrich_hits": ENRICH_HITS_SQL,
    "attach_queries": ATTACH_QUERIES_SQL,
    "collect_results": COLLECT_RESULTS_SQL,
    "embed_column": EMBED_COLUMN_SQL,
    "embed_text_requests": EMBED_REQUESTS_SQL,
    "stream_text_requests": EMBED_REQUESTS_SQL,
    "backfill_name_vectors": BACKFILL_SQL,
    "cosine_top_k": COSINE_TOP_K_SQL,
    "name_vector_agreement": NAME_VECTOR_AGREEMENT_SQL,
    "vector_coverage": VECTOR_COVERAGE_SQL,
    "accuracy_at_k": ACCURACY_SQL,
    "precision_at_k": PRECISION_SQL,
    "recall_at_k": RECALL_SQL,
    "mrr_at_k": MRR_SQL,
    "ndcg_at_k": NDCG_SQL,
    "map_at_k": MAP_SQL,
    "log_search_report": LOG_SEARCH_REPORT_SQL,
    "attach_logged_choice": ATTACH_LOGGED_CHOICE_SQL,
}


# Queue bodies: validity, shape and the product list of accepted messages.
PARSED_MESSAGES_CTE = """
msgs AS (
  SELECT row_number() OVER () AS rid, coalesce(message_id, '') AS message_id, body, sent_at
  FROM queue_messages
),
shaped AS (
  SELECT *, json_valid(body) AS valid,
         CASE WHEN json_valid(body) THEN json_type(body) END AS kind,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
              THEN json_type(body, '$.data') END AS data_kind,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                   AND json_type(body, '$.data') = 'ARRAY'
              THEN json_extract(body, '$.data[*]') END AS elems
  FROM msgs
),
parsed AS (
  SELECT rid, message_id, body, sent_at,
         CASE WHEN NOT valid THEN 'body is not valid JSON'
              WHEN kind <> 'OBJECT' THEN 'body is not a JSON object'
              WHEN data_kind IS NULL THEN NULL
              WHEN data_kind = 'NULL' THEN 'data is null'
              WHEN data_kind <> 'ARRAY' THEN 'data is not an array'
              WHEN list_contains(list_transform(elems, lambda e: json_type(e)), 'NULL')
                THEN 'data holds a null element'
         END AS reason,
         CASE WHEN data_kind IS NULL THEN [] ELSE elems END AS elems
  FROM shaped
),
products AS (
  SELECT rid, message_id, reason,
         CASE WHEN reason IS NULL THEN list_transform(elems, lambda e: {
           'product_id': CASE WHEN coalesce(json_type(e, '$.product_id'), 'NULL') = 'NULL'
                              THEN NULL ELSE json_extract(e, '$.product_id')::VARCHAR END,
           'product_name_th': json_extract_string(e, '$.product_name_th'),
           'product_name_en': json_extract_string(e, '$.product_name_en')}) END AS products
  FROM parsed
)"""

PARSE_MESSAGES_SQL = f"""
WITH {PARSED_MESSAGES_CTE}
SELECT message_id, CASE WHEN reason IS NULL THEN 'ok' ELSE 'rejected' END AS status,
       len(products)::INTEGER AS n_products, products
FROM products"""

READ_MESSAGES_SQL = """
SELECT coalesce(message_id, '') AS message_id, body, sent_at FROM queue_messages"""

# Embedded names of every accepted message, one vector list per product.
MESSAGE_VECTORS_CTE = PARSED_MESSAGES_CTE + """,
items AS (
  SELECT p.rid, p.message_id, u.pos, u.item
  FROM products p, unnest(p.products) WITH ORDINALITY AS u(item, pos)
  WHERE p.reason IS NULL
),
names AS (
  SELECT nullif(item.product_name_th, '') AS text FROM items
  UNION SELECT nullif(item.product_name_en, '') FROM items
),""" + hash_vectors("n", "names") + "," + _vector_list("n", "names") + """,
embedded AS (
  SELECT i.rid, list({'product_id': i.item.product_id, 'th': th.vector, 'en': en.vector}
                     ORDER BY i.pos) AS vectors
  FROM items i
  LEFT JOIN vec_n th ON th.text = nullif(i.item.product_name_th, '')
  LEFT JOIN vec_n en ON en.text = nullif(i.item.product_name_en, '')
  GROUP BY i.rid
)"""

EMBED_MESSAGES_SQL = f"""
WITH {MESSAGE_VECTORS_CTE}
SELECT p.message_id, len(p.products)::INTEGER AS n_products, coalesce(e.vectors, []) AS vectors
FROM products p LEFT JOIN embedded e ON e.rid = p.rid
WHERE p.reason IS NULL"""

QUEUE_REPLIES_SQL = f"""
WITH {MESSAGE_VECTORS_CTE}
SELECT p.message_id, 'PRODUCT_NAME_TRANSFORMED' AS type,
       coalesce(list_transform(e.vectors, lambda v: {{'product_id': v.product_id,
         'product_name_th': v.th, 'product_name_en': v.en}}), []) AS data
FROM products p LEFT JOIN embedded e ON e.rid = p.rid
WHERE p.reason IS NULL"""

REJECTED_MESSAGES_SQL = f"""
WITH {PARSED_MESSAGES_CTE}
SELECT p.message_id, m.body, p.reason FROM parsed p JOIN msgs m ON m.rid = p.rid
WHERE p.reason IS NOT NULL"""

# Seeded negatives: slot 0..N-1 by product id, one draw per pair occurrence.
NEGATIVES_CTE = ELIGIBLE_CTE + "," + TRAINING_PAIRS_CTE + """,
slots AS (SELECT product_id, row_number() OVER (ORDER BY product_id) - 1 AS slot FROM eligible),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY anchor, positive, product_id) AS occurrence
  FROM pairs WHERE positive IS NOT NULL
),
hashed AS (
  SELECT n.*, s.slot AS p,
         ('0x' || substr(md5('42|' || coalesce(anchor, '') || '|' || n.product_id::VARCHAR
                             || '|' || occurrence::VARCHAR), 1, 16))::UBIGINT AS h
  FROM numbered n LEFT JOIN slots s ON s.product_id = n.product_id
),
drawn AS (
  SELECT h.*, CASE WHEN p IS NULL THEN h % (SELECT count(*) FROM slots)
                   WHEN h % ((SELECT count(*) FROM slots) - 1) >= p
                     THEN h % ((SELECT count(*) FROM slots) - 1) + 1
                   ELSE h % ((SELECT count(*) FROM slots) - 1) END AS s
  FROM hashed h
),
negatives AS (
  SELECT d.anchor, d.positive, d.product_id, t.product_id AS negative_id
  FROM drawn d JOIN slots t ON t.slot = d.s
)"""

SAMPLE_NEGATIVES_SQL = f"WITH {NEGATIVES_CTE} SELECT * FROM negatives"

TRAINING_TRIPLETS_SQL = f"""
WITH {NEGATIVES_CTE},
groups AS (
  SELECT anchor FROM pairs WHERE anchor IS NOT NULL
  GROUP BY anchor HAVING count(*) > 1 AND anchor <> ' '
)
SELECT n.anchor, n.positive, n.product_id, n.negative_id, e.product_name_th AS negative
FROM negatives n JOIN groups g ON g.anchor = n.anchor
LEFT JOIN eligible e ON e.product_id = n.negative_id"""

# Saved metric files: cells of every data row of the CSVs directly in a folder.
RUN_CELLS_CTE = """
files AS (
  SELECT path, regexp_replace(content::VARCHAR, '^\\\\xEF\\\\xBB\\\\xBF', '') AS text,
         CASE WHEN starts_with(path, '/runs/eval_10/') THEN 'name' ELSE 'name_desc' END
           AS input_type,
         regexp_extract(path, '[^/]+$') AS file_label
  FROM run_files
  WHERE regexp_matches(path, '^/runs/eval_10(_desc)?/[^/]+\\.csv$')
),
lines AS (
  SELECT input_type, file_label,
         list_filter(string_split(replace(text, '\\x0D\\x0A', '\\x0A'), '\\x0A'),
                     lambda s: s <> '') AS ls
  FROM files
),
rows_ AS (
  SELECT input_type, file_label, string_split(ls[1], ',') AS header, u.line, u.row_no
  FROM lines, unnest(ls[2:]) WITH ORDINALITY AS u(line, row_no)
  WHERE len(ls) >= 1
),
cells AS (
  SELECT input_type, file_label, row_no::INTEGER AS row_no, header[i] AS col,
         nullif(string_split(line, ',')[i], '') AS value
  FROM rows_, range(1, len(header) + 1) AS t(i)
),
runs AS (
  SELECT input_type, file_label, row_no,
         TRY_CAST(max(value) FILTER (WHERE col = 'cos_sim-Accuracy@10') AS DOUBLE) AS acc10,
         TRY_CAST(max(value) FILTER (WHERE col = 'cos_sim-MRR@10') AS DOUBLE) AS mrr10,
         TRY_CAST(max(value) FILTER (WHERE col = 'epoch') AS BIGINT) AS epoch,
         TRY_CAST(max(value) FILTER (WHERE col = 'steps') AS BIGINT) AS steps
  FROM cells GROUP BY input_type, file_label, row_no
),
board AS (
  SELECT (row_number() OVER (ORDER BY acc10 DESC NULLS LAST, file_label, input_type,
                                      epoch, row_no) - 1)::BIGINT AS "index",
         file_label, input_type, epoch, steps, acc10
  FROM runs
)"""

LEADERBOARD_SQL = f"WITH {RUN_CELLS_CTE} SELECT * FROM board"

BEST_RUN_SQL = f"""WITH {RUN_CELLS_CTE}
SELECT file_label, input_type FROM board WHERE "index" = 0"""

FILTER_RUNS_SQL = f"""WITH {RUN_CELLS_CTE}
SELECT * FROM board WHERE contains(file_label, 'mini')"""

RANK_RUNS_SQL = f"""WITH {RUN_CELLS_CTE}
SELECT (row_number() OVER (ORDER BY mrr10 DESC NULLS LAST, file_label, input_type, row_no)
        - 1)::BIGINT AS "index", file_label, input_type, row_no, mrr10 AS value
FROM runs"""

ORACLES.update({
    "parse_queue_messages": PARSE_MESSAGES_SQL,
    "read_queue_messages": READ_MESSAGES_SQL,
    "split_rejected_messages": REJECTED_MESSAGES_SQL,
    "embed_message_products": EMBED_MESSAGES_SQL,
    "queue_embedding_worker": QUEUE_REPLIES_SQL,
    "sample_negatives": SAMPLE_NEGATIVES_SQL,
    "build_training_triplets": TRAINING_TRIPLETS_SQL,
    "leaderboard_from_files": LEADERBOARD_SQL,
    "best_run": BEST_RUN_SQL,
    "filter_runs_by_label": FILTER_RUNS_SQL,
    "rank_runs": RANK_RUNS_SQL,
})


REQUEST_SEARCH_SQL = f"""
WITH {ELIGIBLE_CTE},
{_NAME_CORPUS},
{hash_vectors('q', 'embedding_requests')},
{hash_vectors('c', 'corpus')},
{top_k('s', 'q', 'c', 'embedding_requests', 'corpus', 10)}
SELECT r.request_id, h.rank::INTEGER AS rank, h.cid::BIGINT AS cid, h.score
FROM embedding_requests r JOIN ranked_s h ON h.qtext = r.text"""

# Triplet loss over drawn negatives: |x - y|^2 = |x|^2 + |y|^2 - 2 x.y on the
# sparse bucket sums.
TRIPLET_LOSS_SQL = f"""
WITH {NEGATIVES_CTE},
trip AS (
  SELECT n.anchor, n.positive, e.product_name_th AS negative
  FROM negatives n JOIN eligible e ON e.product_id = n.negative_id
  WHERE n.anchor IS NOT NULL AND e.product_name_th IS NOT NULL
),
texts AS (SELECT anchor AS text FROM trip UNION SELECT positive FROM trip
          UNION SELECT negative FROM trip),
{hash_vectors('t', 'texts')},
text_pairs AS (SELECT DISTINCT anchor AS x, positive AS y FROM trip
               UNION SELECT DISTINCT anchor, negative FROM trip),
dots AS (
  SELECT p.x, p.y, coalesce(sum(a.v * b.v), 0) AS d
  FROM text_pairs p LEFT JOIN hv_t a ON a.text = p.x LEFT JOIN hv_t b ON b.text = p.y AND b.b = a.b
  GROUP BY p.x, p.y
),
dist AS (
  SELECT d.x, d.y, sqrt((coalesce(nx.n2, 0) + coalesce(ny.n2, 0) - 2 * d.d)::DOUBLE) AS dist
  FROM dots d LEFT JOIN n2_t nx ON nx.text = d.x LEFT JOIN n2_t ny ON ny.text = d.y
),
losses AS (
  SELECT greatest(ap.dist - an.dist + 1.0, 0.0) AS loss
  FROM trip t
  JOIN dist ap ON ap.x = t.anchor AND ap.y = t.positive
  JOIN dist an ON an.x = t.anchor AND an.y = t.negative
)
SELECT count(*)::BIGINT AS triplets, avg(loss) AS mean_loss,
       avg(CASE WHEN loss > 0 THEN 1.0 ELSE 0.0 END) AS positive_share
FROM losses"""

ORACLES.update({
    "stream_request_search": REQUEST_SEARCH_SQL,
    "triplet_loss": TRIPLET_LOSS_SQL,
})


def _decoded(blob: str) -> str:
    """UTF-8 text of a blob, else its bytes read as ISO-8859-1 code points."""
    latin1 = (f"array_to_string(list_transform(regexp_extract_all({blob}::VARCHAR, "
              f"'\\\\x[0-9A-F]{{2}}|.'), lambda t: CASE WHEN starts_with(t, '\\x') "
              f"AND len(t) = 4 THEN chr(('0x' || substr(t, 3, 2))::INTEGER) ELSE t END), '')")
    return f"coalesce(try(decode({blob})), {latin1})"


def _csv_cells(folders: dict) -> str:
    conds = " OR ".join(f"regexp_matches(path, '^{f}[^/]+\\.csv$')" for f in folders)
    kind = " ".join(f"WHEN starts_with(path, '{f}') AND NOT contains(substr(path, "
                    f"{len(f) + 1}), '/') THEN '{t}'" for f, t in folders.items())
    return f"""
csv_files AS (
  SELECT CASE {kind} END AS input_type, regexp_extract(path, '[^/]+$') AS file_label,
         regexp_replace({_decoded('content')}, '^\\x{{FEFF}}', '') AS text
  FROM run_files WHERE {conds}
),
csv_lines AS (
  SELECT input_type, file_label,
         list_filter(string_split(replace(text, chr(13) || chr(10), chr(10)), chr(10)),
                     lambda s: s <> '') AS ls
  FROM csv_files
),
csv_rows AS (
  SELECT input_type, file_label, string_split(ls[1], ',') AS header, u.line, u.row_no
  FROM csv_lines, unnest(ls[2:]) WITH ORDINALITY AS u(line, row_no)
  WHERE len(ls) >= 1
),
csv_cells AS (
  SELECT input_type, file_label, row_no::INTEGER AS row_no, header[i] AS "column",
         nullif(string_split(line, ',')[i], '') AS value
  FROM csv_rows, range(1, len(header) + 1) AS t(i)
)"""


LABELLED_CSV_SQL = f"""
WITH {_csv_cells({'/runs/eval_10/': 'name'})}
SELECT file_label, row_no, "column", value FROM csv_cells"""

MERGE_RUNS_SQL = f"""
WITH {_csv_cells({'/runs/eval_10/': 'name', '/runs/eval_10_desc/': 'name_desc'})}
SELECT input_type, file_label, row_no, "column", value FROM csv_cells"""

ORACLES.update({
    "read_labelled_csv": LABELLED_CSV_SQL,
    "merge_runs": MERGE_RUNS_SQL,
})


JSON_DOCUMENTS_SQL = """
WITH docs AS (
  SELECT path, try(decode(content)) AS text FROM run_files
  WHERE starts_with(path, '/configs/') AND ends_with(path, '.json')
),
checked AS (
  SELECT path, text, coalesce(json_valid(text), false) AS valid,
         CASE WHEN json_valid(text) THEN json_type(text) END AS kind
  FROM docs
)
SELECT path, valid,
       CASE WHEN kind = 'OBJECT' AND json_type(text, '$.model_name') = 'VARCHAR'
            THEN json_extract_string(text, '$.model_name') END AS model_name,
       CASE WHEN kind = 'OBJECT' AND json_type(text, '$.batch_size') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract_string(text, '$.batch_size') AS BIGINT) END AS batch_size,
       CASE WHEN kind = 'OBJECT' AND json_type(text, '$.lang') = 'VARCHAR'
            THEN json_extract_string(text, '$.lang') END AS lang
FROM checked"""

ORACLES["read_json_documents"] = JSON_DOCUMENTS_SQL


QUEUE_REPLY_TEXT_SQL = f"""
WITH {MESSAGE_VECTORS_CTE},
replies AS (
  SELECT p.message_id, coalesce(list_transform(e.vectors, lambda v: json_object(
           'product_id', CASE WHEN v.product_id IS NULL THEN NULL ELSE json(v.product_id) END,
           'product_name_th', v.th, 'product_name_en', v.en)), []) AS items
  FROM products p LEFT JOIN embedded e ON e.rid = p.rid
  WHERE p.reason IS NULL
)
SELECT message_id,
       '{{"type":"PRODUCT_NAME_TRANSFORMED","data":[' || array_to_string(items, ',') || ']}}'
         AS reply
FROM replies"""

ORACLES["write_queue_replies"] = QUEUE_REPLY_TEXT_SQL


REJECTION_SUMMARY_SQL = f"""
WITH {PARSED_MESSAGES_CTE}
SELECT reason, CAST(sent_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*)::BIGINT AS messages,
       count(DISTINCT message_id)::BIGINT AS distinct_ids
FROM parsed WHERE reason IS NOT NULL
GROUP BY 1, 2"""

ORACLES["rejected_message_summary"] = REJECTION_SUMMARY_SQL


# Per frequent term, the ten others that share the largest part of its products.
RELATED_TERMS_SQL = f"""
WITH {INTERACTIONS_CTE},
plain AS (
  SELECT DISTINCT translate(trim(search_term, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                            'abcdefghijklmnopqrstuvwxyz') AS term, * EXCLUDE (search_term)
  FROM interactions
),
opened AS (
  SELECT DISTINCT term, product_id FROM plain
  WHERE term IN (SELECT term FROM plain WHERE term <> '' GROUP BY term HAVING count(*) >= 10)
),
sizes AS (SELECT term, count(*) AS n FROM opened GROUP BY term),
pairs AS (
  SELECT a.term, b.term AS other, count(*) AS shared
  FROM opened a JOIN opened b ON a.product_id = b.product_id AND a.term <> b.term
  GROUP BY 1, 2
)
SELECT term AS search_term, row_number() OVER (PARTITION BY term ORDER BY score DESC, other) AS rank,
       other AS related_term, shared, score
FROM (SELECT p.*, p.shared::DOUBLE / (a.n + b.n - p.shared) AS score
      FROM pairs p JOIN sizes a ON a.term = p.term JOIN sizes b ON b.term = p.other)
QUALIFY rank <= 10"""

# Per anchor, the ten best products of all that are no right answer for it.
UNOPENED_HITS_SQL = f"""
WITH {ELIGIBLE_CTE}, {ANCHOR_GROUPS_CTE},
corpus AS (SELECT product_id AS cid, product_name_th AS text FROM eligible
           WHERE product_name_th IS NOT NULL),
asked AS (SELECT anchor AS text FROM groups),
{hash_vectors('q', 'asked')},
{hash_vectors('c', 'corpus')},
{top_k('s', 'q', 'c', 'asked', 'corpus', 1_000_000_000)}
SELECT g.anchor, row_number() OVER wrong AS rank,
       r.cid AS negative_id, c.text AS negative, r.score
FROM ranked_s r JOIN groups g ON g.anchor = r.qtext JOIN corpus c ON c.cid = r.cid
WHERE NOT list_contains(g.product_ids, r.cid) AND c.text <> g.anchor
  AND NOT list_contains(coalesce(g.positives, []), c.text)
WINDOW wrong AS (PARTITION BY g.anchor ORDER BY r.score DESC, r.cid)
QUALIFY row_number() OVER wrong <= 10"""

ORACLES.update({
    "related_search_terms": RELATED_TERMS_SQL,
    "mine_hard_negatives": UNOPENED_HITS_SQL,
})


# Per request, the ten best names among those current when it was received.
DATED_SEARCH_SQL = f"""
WITH dated AS (
  SELECT product_id AS pid, product_name_th AS text, updated_at AS since,
         coalesce(lead(updated_at) OVER (PARTITION BY product_id ORDER BY updated_at),
                  TIMESTAMPTZ '9999-01-01') AS until
  FROM (SELECT DISTINCT ON (product_id, updated_at) * FROM product_catalog
        WHERE product_photo IS NOT NULL AND product_price > 0)
),
names AS (SELECT row_number() OVER (ORDER BY pid, since) AS cid, * FROM dated
          WHERE text IS NOT NULL),
{hash_vectors('q', 'embedding_requests')},
{hash_vectors('c', 'names')},
{top_k('s', 'q', 'c', 'embedding_requests', 'names', 1_000_000_000)}
SELECT r.request_id, row_number() OVER best AS rank, n.pid AS cid, s.score,
       n.text AS product_name_th
FROM embedding_requests r JOIN ranked_s s ON s.qtext = r.text JOIN names n ON n.cid = s.cid
WHERE r.received_at >= n.since AND r.received_at < n.until
WINDOW best AS (PARTITION BY r.request_id ORDER BY s.score DESC, n.pid)
QUALIFY row_number() OVER best <= 10"""

ORACLES["search_changing_catalog"] = DATED_SEARCH_SQL
