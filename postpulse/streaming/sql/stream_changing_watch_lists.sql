WITH uses AS MATERIALIZED (
    SELECT row_number() OVER () AS use_id, term, ts
    FROM post_tokens
    WHERE ts IS NOT NULL AND term <> ''
)
SELECT list_name, uses.term, count(DISTINCT use_id) AS n, max(ts) AS last_ts
FROM uses JOIN watch_terms ON uses.term = lower(watch_terms.term)
WHERE coalesce(added_at <= ts, true) AND coalesce(ts < removed_at, true)
GROUP BY ALL
