WITH split AS (SELECT doc_id, source, string_split(text, chr(10)) AS lines FROM documents),
numbered AS (SELECT doc_id, source, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split),
trimmed AS (SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS content FROM numbered),
judged AS (
    SELECT *, content != '' AND count(DISTINCT [source]) OVER (PARTITION BY content) >= 8 AS is_boilerplate
    FROM trimmed
)
SELECT doc_id,
       coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT is_boilerplate), '') AS text,
       CAST(count_if(is_boilerplate) AS INT) AS lines_removed
FROM judged
GROUP BY doc_id
UNION ALL
SELECT doc_id, NULL, 0 FROM documents WHERE text IS NULL
