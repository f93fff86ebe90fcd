"""Brute-force DuckDB versions of the SQL-expressible corpus reports, comparing every window or line."""

_WHITESPACE_TOKENS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_TEXT = """translate(
    coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""
_LOWERCASE_WORDS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_CONTAMINATION = f"""
WITH items AS (
    SELECT item_id, {_LOWERCASE_WORDS} AS words, least(len(words), 13) AS width
    FROM benchmark WHERE width > 0),
patterns AS (
    SELECT item_id, unnest(list_transform(range(1, len(words) - width + 2),
        lambda i: array_to_string(words[i:i + width - 1], ' '))) AS phrase
    FROM items),
docs AS MATERIALIZED (SELECT doc_id, {_LOWERCASE_WORDS} AS words FROM documents),
starts AS (
    SELECT *, unnest(range(1, len(words) - width + 2)) AS start
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM items)) AS width FROM docs)),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS words_hit, list_distinct(list(item_id::VARCHAR)) AS ids
    FROM (SELECT doc_id, item_id, unnest(range(start, start + width)) AS place
        FROM starts JOIN patterns ON phrase = array_to_string(words[start:start + width - 1], ' '))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(words_hit, 0) AS n_hit,
    coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(list_sort(ids), ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)"""

TEXT_WITHOUT_BOILERPLATE = """
WITH lines AS (
    SELECT doc_id, source, count(*) OVER (PARTITION BY source) AS host_pages,
        unnest(string_split(text, chr(10))) AS line,
        generate_subscripts(string_split(text, chr(10)), 1) AS place
    FROM documents),
judged AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, content) AS pages,
        content <> '' AND pages >= 3 AND pages / host_pages > 0.05 AS dropped
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
        FROM lines))
SELECT doc_id, documents.source, count(line) AS n_lines,
    count(line) FILTER (dropped) AS n_removed_lines,
    coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped),
        if(n_lines > 0, '', NULL)) AS text
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id, documents.source"""

REPEATED_PASSAGES = f"""
WITH docs AS MATERIALIZED (SELECT doc_id, {_WHITESPACE_TOKENS} AS words FROM documents),
repeats AS (
    SELECT doc_id, start FROM (SELECT *, unnest(range(1, len(words) - 48)) AS start FROM docs)
    QUALIFY doc_id > min(doc_id) OVER (PARTITION BY array_to_string(words[start:start + 49], ' '))),
removed AS (
    SELECT doc_id, list(DISTINCT place) AS places
    FROM (SELECT doc_id, unnest(range(start, start + 50)) AS place FROM repeats) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(len(places), 0) AS n_removed,
    sha256(coalesce(array_to_string(
        list_filter(words, lambda word, i: NOT coalesce(list_contains(places, i), false)),
        ' '), '')) AS kept_sha256
FROM docs LEFT JOIN removed USING (doc_id)"""

LANGUAGE_COLLOCATIONS = rf"""
WITH clauses AS MATERIALIZED (
    SELECT lang, regexp_extract_all(clause, '[^\x20\x09]+') AS words
    FROM (SELECT coalesce(lang, 'und') AS lang,
        unnest(regexp_split_to_array({_LOWERCASE_TEXT}, '[.,;:!?\x0A-\x0D]')) AS clause FROM documents)),
counts AS MATERIALIZED (
    SELECT lang, phrase, count(*) AS f
    FROM (SELECT lang, unnest(list_transform(range(1, len(words) - width + 2),
            lambda i: array_to_string(words[i:i + width - 1], ' '))) AS phrase
        FROM (SELECT *, unnest([1, 2, 3, 4]) AS width FROM clauses))
    GROUP BY ALL HAVING f >= 30),
candidates AS MATERIALIZED (
    SELECT lang, phrase, f AS a, string_split(phrase, ' ') AS words FROM counts
    WHERE len(words) > 1),
weakest AS (
    SELECT c.lang, c.phrase, a, head.f AS l, tail.f AS r,
        (2000000::HUGEINT * a // (l + r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM candidates) c
    JOIN counts head ON head.lang = c.lang AND head.phrase = array_to_string(words[:k], ' ')
    JOIN counts tail ON tail.lang = c.lang AND tail.phrase = array_to_string(words[k + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1),
holders AS (
    SELECT lang, array_to_string(words[first:last], ' ') AS phrase, max(a) AS longer
    FROM (SELECT lang, a, words, first, unnest(range(first + 1, len(words) + 1)) AS last
        FROM (SELECT *, unnest(range(1, len(words))) AS first FROM candidates))
    WHERE last - first + 1 < len(words) GROUP BY ALL)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM weakest LEFT JOIN holders USING (lang, phrase)
JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM clauses GROUP BY lang) USING (lang)
WHERE longer IS NULL OR 100 * longer < 80 * a
QUALIFY rank <= 2000"""

FILTER_INTERACTIONS = f"""
WITH RECURSIVE orders(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) AS t(letter)
    WHERE NOT contains(filter_order, letter)),
docs AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body, {_WHITESPACE_TOKENS} AS words
    FROM documents),
judged AS (
    SELECT part,
        doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
        doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic,
        concat(if(len(words) < 100, 'A', ''),
            if(100 * len(list_distinct(words)) < 80 * len(words), 'B', ''),
            if(100 * len(regexp_extract_all(body, '[A-Z]')) > 10 * length(body), 'C', ''),
            if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
            if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS failed
    FROM docs),
steps AS (
    SELECT *, contains(failed, filter_order[step]) AS fails,
        translate(failed, left(filter_order, step - 1), '') <> failed AS gone
    FROM judged, orders, range(1, 6) AS t(step) WHERE length(filter_order) = 5)
SELECT part, filter_order, step::INT AS step,
    count(*) FILTER (NOT fails AND NOT gone) AS kept,
    count(*) FILTER (fails AND NOT gone) AS removed,
    count(*) FILTER (fails AND gone) AS redundant,
    count(*) FILTER (fails AND length(failed) = 1) AS unique_fails,
    count(*) FILTER (fails AND NOT gone AND good) AS good_lost,
    count(*) FILTER (fails AND NOT gone AND toxic) AS toxic_lost,
    (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley
FROM steps GROUP BY part, filter_order, step"""
