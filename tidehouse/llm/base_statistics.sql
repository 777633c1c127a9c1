WITH texts AS MATERIALIZED (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(generate_series(1, len(words) - 7)) AS start,
           unnest([array_to_string(words[start:start + 7], ' ')
                   FOR start IN generate_series(1, len(words) - 7)]) AS content
    FROM texts
), covered AS (
    SELECT doc_id, unnest(generate_series(start, start + 7)) AS place
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1)
), repeats AS (
    SELECT doc_id, count(DISTINCT place) AS repeated FROM covered GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id)
