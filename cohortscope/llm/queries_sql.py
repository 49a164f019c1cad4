"""DuckDB reference implementations of the text queries that can be expressed in SQL."""

FILTER_INTERACTIONS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part,
        concat(
            IF(len(words) < 100, 'A', ''),
            IF(100 * len(list_distinct(words)) < 80 * len(words), 'B', ''),
            IF(100 * len(regexp_extract_all(body, '[A-Z]')) > 10 * length(body), 'C', ''),
            IF(regexp_matches(body, '[#$%&*|]'), 'D', ''),
            IF(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')
        ) AS fails,
        doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS is_good,
        doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS is_toxic
    FROM texts
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), steps AS (
    SELECT a.letter || b.letter || c.letter || d.letter || e.letter AS filter_order, step::INT AS step
    FROM letters a, letters b, letters c, letters d, letters e, range(1, 6) AS numbers(step)
    WHERE len(list_distinct([a.letter, b.letter, c.letter, d.letter, e.letter])) = 5
), applied AS (
    SELECT *, filter_order[step] AS letter,
        coalesce(list_min([place FOR place IN range(1, 6) IF contains(fails, filter_order[place])]), 6) AS goes_at
    FROM (SELECT *, count(*) AS n FROM judged GROUP BY ALL), steps
), figures AS (
    SELECT part, filter_order, step,
        sum(IF(goes_at > step, n, 0))::BIGINT AS kept,
        sum(IF(goes_at = step, n, 0))::BIGINT AS removed,
        sum(IF(goes_at < step AND contains(fails, letter), n, 0))::BIGINT AS redundant,
        sum(IF(fails = letter, n, 0))::BIGINT AS unique_fails,
        sum(IF(goes_at = step AND is_good, n, 0))::BIGINT AS good_lost,
        sum(IF(goes_at = step AND is_toxic, n, 0))::BIGINT AS toxic_lost
    FROM applied GROUP BY ALL
)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley, filter_order[step] AS "filter"
FROM figures
"""

INFILLED_DOCUMENTS_SQL = """
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS body, length(body) AS n,
        [('0x' || substr(sha256('1:' || doc_id), start, 8))::BIGINT FOR start IN [1, 9, 17, 25]] AS h
    FROM documents
), cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
        CASE WHEN n = 0 OR regexp_matches(body, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
             WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form,
        '<P>' || substr(body, 1, low) AS head, '<M>' || substr(body, low + 1, high - low) AS gap,
        '<S>' || substr(body, high + 1) AS tail
    FROM drawn
)
SELECT doc_id, n, form,
    IF(form = 'plain', NULL, low) AS prefix_chars, IF(form = 'plain', NULL, high - low) AS middle_chars,
    sha256(CASE form WHEN 'plain' THEN body WHEN 'psm' THEN head || tail || gap ELSE tail || head || gap END)
        AS output_sha256,
    sha256(body) AS restored_sha256
FROM cut
"""
