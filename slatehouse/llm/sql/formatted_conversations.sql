-- The conversations that are not the beginning of another, as ChatML in parts of 1,024 turns.
WITH tidied AS (
    SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text
    FROM conversations
    WHERE conv_id IS NOT NULL
),
turns AS (
    SELECT *, sha256(concat_ws(':', length(role), role, text)) AS digest,
        row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS LAST, digest) AS position
    FROM tidied
),
wholes AS (
    SELECT conv_id, string_agg(digest, '' ORDER BY position) AS digests FROM turns GROUP BY conv_id
),
maximal AS (
    SELECT min(conv_id) AS conv_id
    FROM wholes
    GROUP BY digests
    QUALIFY NOT starts_with(lead(digests, 1, '') OVER (ORDER BY digests), digests)
),
written AS (
    SELECT conv_id, position, role, (position - 1) // 1024 AS part,
        '<|im_start|>' || regexp_replace(role, '<\|im_(start|end)\|>', ' ', 'g') || chr(10) AS head,
        regexp_replace(text, '<\|im_(start|end)\|>', ' ', 'g') || '<|im_end|>' AS body
    FROM turns SEMI JOIN maximal USING (conv_id)
),
placed AS (
    SELECT *,
        sum(length(head || body) + 1) OVER so_far - 1 AS stop
    FROM written
    WINDOW so_far AS (PARTITION BY conv_id, part ORDER BY position)
)
SELECT conv_id, part, CAST(count(*) AS INTEGER) AS n_turns,
    string_agg(head || body || chr(10), '' ORDER BY position) AS text,
    '[' || coalesce(
        string_agg(
            format('{{"start":{},"end":{}}}', stop - length(body), stop), ',' ORDER BY position
        ) FILTER (role = 'assistant'),
        ''
    ) || ']' AS trained_spans
FROM placed
GROUP BY conv_id, part
