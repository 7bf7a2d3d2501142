"""DuckDB reference queries defining the expected output of selected jobs, over views named after the input tables."""

# This query ignores redirects and canonical links, so the only aliases are variant spellings of the same URL.
URL_VERDICTS = r"""
WITH rules(verdict, domain, prefix) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
        ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
),
parts AS (
    SELECT
        page_id,
        translate(
            coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
)
SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict, NULL::VARCHAR AS alias_rule
FROM parts LEFT JOIN rules ON (host = domain OR ends_with(host, '.' || domain)) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || prefix) DESC) = 1
"""

HIGHEST_INNER_PRODUCTS = """
WITH usable AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scored AS (
    SELECT asked.vec_id AS query_id, other.vec_id, list_dot_product(asked.vector, other.vector)::BIGINT AS score
    FROM usable asked JOIN usable other ON asked.vec_id <> other.vec_id
    WHERE asked.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 10
"""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

SOURCE_DIVERGENCES = rf"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents
),
uses AS (SELECT doc, lang, source, unnest(terms) AS term FROM docs),
kept AS (SELECT lang, term, count(*) AS n FROM uses GROUP BY ALL HAVING count(DISTINCT doc) >= 3),
shares AS MATERIALIZED (
    SELECT lang, source, term, coalesce(used.n, 0) AS own,
        1 + 1000000000::HUGEINT * (own + 1) // sum(own + 1) OVER (PARTITION BY lang, source) AS p,
        1 + 1000000000::HUGEINT * (kept.n + 1) // sum(kept.n + 1) OVER (PARTITION BY lang, source) AS q
    FROM (SELECT DISTINCT lang, source FROM docs) LEFT JOIN kept USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM uses GROUP BY ALL) used USING (lang, source, term)
),
valued AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
        coalesce(sum((a.p - b.p) * (a.p - b.p) // b.p), 0)::BIGINT AS value
    FROM shares a JOIN shares b ON a.lang = b.lang AND a.term IS NOT DISTINCT FROM b.term AND a.source <> b.source
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, ((p - q) * (p - q) // q)::BIGINT FROM shares WHERE own > 0 AND p > q
)
SELECT *, (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER AS rank
FROM valued
QUALIFY part = 'pair' OR rank <= 200
"""

_WORDS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

CONTAMINATED_WORDS = f"""
WITH docs AS MATERIALIZED (SELECT row_number() OVER () AS doc, doc_id, {_WORDS} AS words FROM documents),
items AS (
    SELECT coalesce(item_id::VARCHAR, '') AS item, {_WORDS} AS words, least(len(words), 10) AS width FROM benchmark
),
phrases AS (
    SELECT item, width,
        unnest([array_to_string(words[n:n + width - 1], ' ') FOR n IN range(1, len(words) - width + 2)]) AS phrase
    FROM items WHERE width > 0
),
stretches AS (
    SELECT doc, width, unnest(range(1, len(words) - width + 2)) AS place,
        unnest([array_to_string(words[n:n + width - 1], ' ') FOR n IN range(1, len(words) - width + 2)]) AS phrase
    FROM docs, (SELECT DISTINCT width FROM phrases)
),
hits AS (
    SELECT doc, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS found
    FROM (SELECT *, unnest(range(place, place + width)) AS word FROM stretches JOIN phrases USING (width, phrase))
    GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(found), 0) AS n_items,
    sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256, found IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc)
"""
