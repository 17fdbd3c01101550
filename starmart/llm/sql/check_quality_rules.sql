-- Every document's measures, the boilerplate lines of its source, and the verdict.
WITH texts AS (
    SELECT DISTINCT source, coalesce(text, '') AS body FROM documents
), numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS n, *, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           count(*) OVER (PARTITION BY source) AS source_texts
    FROM texts
), lines AS (
    SELECT n, source, source_texts, line,
           len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS line_words,
           regexp_replace(regexp_replace(lower(line), '[^\p{L}\p{M}\p{N}]+', '', 'g'),
                          '[0-9]+', '0', 'g') AS wording
    FROM (SELECT n, source, source_texts, unnest(string_split(body, chr(10))) AS line FROM numbered)
), judged_lines AS (
    SELECT *, wording <> '' AND (count(DISTINCT n) OVER alike > greatest(3, source_texts / 100)
                                 OR count(DISTINCT n) FILTER (line_words >= 3) OVER alike > 20)
              AS boilerplate
    FROM lines WINDOW alike AS (PARTITION BY source, wording)
), line_counts AS (
    SELECT n, count(*) FILTER (line_words > 0) - count(DISTINCT line) FILTER (line_words > 0)
              AS n_dup_lines,
           count(*) FILTER (boilerplate) AS n_removed_lines,
           coalesce(sum(line_words) FILTER (boilerplate), 0)::BIGINT AS n_removed_words
    FROM judged_lines GROUP BY n
), windows AS (
    SELECT n, place, list(word) OVER five AS run
    FROM (SELECT n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM numbered)
    WINDOW five AS (PARTITION BY n ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
), repeats AS (
    SELECT n, count(DISTINCT covered) AS n_repeat_words
    FROM (
        SELECT n, unnest(range(place, place + 5)) AS covered
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY n, run) > 1)
    ) GROUP BY n
), measured AS (
    SELECT source, body, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words, n_removed_lines, n_removed_words
    FROM numbered JOIN line_counts USING (n) LEFT JOIN repeats USING (n)
), verdicts AS (
    SELECT *, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
           n_removed_words > 0 AND n_words - n_removed_words < greatest(10, n_words / 5) AS depleted
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT (base_failed OR depleted) AS kept, depleted, n_removed_lines, n_removed_words
FROM documents d
JOIN verdicts v ON d.source IS NOT DISTINCT FROM v.source AND coalesce(d.text, '') = v.body
