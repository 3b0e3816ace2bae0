"""Brute-force DuckDB versions of the corpus queries expressible in SQL, used as test references."""


def _connected_components_sql(nodes: str) -> str:
    """Build CTEs that label each ``id`` in ``nodes`` with the minimum id reachable via ``links``."""
    return f"""
        reach(id, other) AS (
            SELECT id, id FROM {nodes}
            UNION
            SELECT reach.id, links.other FROM reach JOIN links ON reach.other = links.id),
        outcomes AS (
            SELECT id, min(other) AS component_id,
                (SELECT count(*) FROM links WHERE links.id = reach.id) AS n_links
            FROM reach GROUP BY id)"""


def _lower_ascii(text: str) -> str:
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


SIMILAR_DOCUMENTS = rf"""
    WITH RECURSIVE worded AS (
        SELECT doc_id AS id,
            regexp_extract_all({_lower_ascii("coalesce(text, '')")}, '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    sequence AS (
        SELECT id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n_words
        FROM worded),
    shingles AS (
        SELECT DISTINCT id, string_agg(word, ' ') OVER (
            PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS shingle
        FROM sequence QUALIFY place <= greatest(n_words - 4, 0)),
    sizes AS (SELECT id, count(shingle) AS n FROM worded LEFT JOIN shingles USING (id) GROUP BY id),
    links AS (
        SELECT shared.id, other
        FROM (SELECT a.id, b.id AS other, count(*) AS common
              FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.id != b.id
              GROUP BY ALL) shared
        JOIN sizes a ON a.id = shared.id JOIN sizes b ON b.id = other
        WHERE 100 * common >= 85 * (a.n + b.n - common)),
    {_connected_components_sql("sizes")}
    SELECT id AS doc_id, n AS n_shingles, component_id, n_links
    FROM sizes JOIN outcomes USING (id)"""

SIMILAR_EMBEDDINGS = f"""
    WITH RECURSIVE vectors AS (
        SELECT vec_id AS id, label, embedding::DOUBLE[] AS vector FROM embeddings),
    usable AS MATERIALIZED (
        FROM vectors
        WHERE len(list_filter(vector, lambda x: isfinite(x))) = len(vector)
            AND len(list_filter(vector, lambda x: x != 0)) > 0),
    links AS (
        SELECT a.id, b.id AS other FROM usable a JOIN usable b USING (label)
        WHERE a.id != b.id AND list_cosine_similarity(a.vector, b.vector) >= 0.93),
    {_connected_components_sql("vectors")}
    SELECT id AS vec_id, n_links, component_id, id = component_id AS kept FROM outcomes"""

URL_VERDICTS = f"""
    WITH rules(verdict, host, path) AS (
        VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
               ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')),
    parsed AS (
        SELECT page_id,
            {_lower_ascii("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
            regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages)
    SELECT page_id, parsed.host, parsed.path, rules.host || rules.path AS rule,
        coalesce(verdict, 'allow') AS verdict
    FROM parsed LEFT JOIN rules
        ON ends_with('.' || parsed.host, '.' || rules.host) AND starts_with(parsed.path, rules.path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""

DOCUMENT_SHARDS = """
    WITH sized AS (SELECT doc_id, coalesce(strlen(text), 0) + 8 AS size FROM documents),
    placed AS (
        SELECT *, (24 * (2 * sum(size) OVER (ORDER BY doc_id) - size)
                   // (2 * sum(size) OVER ()))::INTEGER AS shard
        FROM sized)
    SELECT *, row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot FROM placed"""
