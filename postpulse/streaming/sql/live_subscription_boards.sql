-- Tests every use of a watched term against every subscription.
WITH tidy AS (
    SELECT * REPLACE ([lower(term) FOR term IN coalesce(terms, []) IF term <> ''] AS terms)
    FROM subscriptions
),
totals AS (
    SELECT subscription_id, if(term LIKE '#%', 'hashtags', 'keywords') AS board, term, count(*) AS n
    FROM feed_posts JOIN text_tokens USING (text) JOIN watched USING (term) CROSS JOIN tidy
    WHERE (coalesce(len(languages), 0) = 0 OR list_contains(languages, lang))
        AND (
            list_bool_or([contains(lower(text), tracked) FOR tracked IN terms])
            OR (lon BETWEEN box.west AND box.east AND lat BETWEEN box.south AND box.north)
            OR (box IS NULL AND len(terms) = 0)
        )
    GROUP BY ALL
)
SELECT
    subscription_id,
    board,
    row_number() OVER (PARTITION BY subscription_id, board ORDER BY n DESC, term)::INTEGER AS rank,
    term AS key,
    n
FROM totals
