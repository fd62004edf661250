-- Tests every post against every subscription.
WITH terms AS (
    SELECT subscription_id, lower(term) AS term FROM subscriptions, unnest(terms) AS listed(term)
    WHERE term <> ''
),
term_hits AS (
    SELECT DISTINCT subscription_id, post_id, true AS hit
    FROM (SELECT post_id, lower(text) AS lowered FROM distinct_posts)
    JOIN terms ON contains(lowered, term)
)
SELECT
    subscription_id,
    post_id,
    hit IS NOT NULL AS by_term,
    coalesce(lon BETWEEN box.west AND box.east AND lat BETWEEN box.south AND box.north, false)
        AS by_place
FROM distinct_posts CROSS JOIN subscriptions LEFT JOIN term_hits USING (subscription_id, post_id)
WHERE (coalesce(len(languages), 0) = 0 OR list_contains(languages, lang))
    AND (
        by_term
        OR by_place
        OR (box IS NULL AND subscription_id NOT IN (SELECT subscription_id FROM terms))
    )
