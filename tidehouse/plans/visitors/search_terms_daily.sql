WITH {{logs}},
-- DuckDB lower-cases letter by letter, so the dotted I and the final sigma are mapped first.
keywords AS (
    SELECT day, mid, lower(regexp_replace(
        replace(doc ->> '$.page.keyword', 'İ', 'i' || chr(775)),
        '([\p{Lu}\p{Ll}])Σ([^\p{Lu}\p{Ll}]|$)', '\1ς\2', 'g'
    )) AS keyword
    FROM views
),
terms AS (
    SELECT day, mid, unnest(list_distinct(string_split_regex(keyword, '[ \t\n\r\x{3000}]'))) AS term
    FROM keywords
)
SELECT day, term, count(*) AS searches, count(DISTINCT mid) AS devices
FROM terms
WHERE term <> ''
GROUP BY ALL
