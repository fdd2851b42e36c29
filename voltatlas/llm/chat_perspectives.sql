WITH seats AS (SELECT DISTINCT conv_id, role AS perspective FROM conversations WHERE role != 'system'),
seen AS (
    SELECT conv_id, perspective, coalesce(role = perspective, false) AS is_own,
           row_number() OVER (PARTITION BY conv_id, perspective ORDER BY turn, role, text) AS place,
           '<|im_start|>' || CASE
               WHEN role = perspective THEN 'assistant'
               WHEN role = 'system' THEN 'system'
               ELSE concat_ws(' name=', 'user', translate(replace(role, '<|im_', '< |im_'), chr(13) || chr(10), '  '))
           END || chr(10) AS header,
           concat(replace(text, '<|im_', '< |im_'), '<|im_end|>') AS message
    FROM conversations LEFT JOIN seats USING (conv_id)
),
placed AS (
    SELECT *, CAST(sum(length(header || message) + 1) OVER so_far - 1 AS BIGINT) AS stop
    FROM seen
    WINDOW so_far AS (PARTITION BY conv_id, perspective ORDER BY place)
)
-- For transcripts that are short enough to be one part.
SELECT conv_id, perspective, CAST(0 AS BIGINT) AS part, CAST(count(*) AS INT) AS n_turns,
       string_agg(header || message || chr(10), '' ORDER BY place) AS text,
       coalesce(list({'start': stop - length(message), 'stop': stop} ORDER BY place) FILTER (is_own), []) AS loss_spans,
       CAST(sum(if(is_own, length(message), 0)) AS BIGINT) AS loss_chars
FROM placed
GROUP BY conv_id, perspective
