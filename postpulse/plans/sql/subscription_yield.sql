-- Tests every post against every subscription.
WITH terms AS (
    SELECT subscription_id, lower(term) AS term FROM subscriptions, unnest(terms) AS listed(term)
    WHERE term <> ''
),
term_hits AS (
    SELECT DISTINCT subscription_id, post_id, true AS hit
    FROM (SELECT post_id, lower(text) AS lowered FROM distinct_posts)
    JOIN terms ON contains(lowered, term)
),
tests AS (
    SELECT
        subscription_id,
        hit IS NOT NULL AS by_term,
        coalesce(lon BETWEEN box.west AND box.east AND lat BETWEEN box.south AND box.north, false)
            AS by_place,
        coalesce(len(languages), 0) = 0 OR coalesce(list_contains(languages, lang), false) AS fits
    FROM subscriptions LEFT JOIN posts ON true LEFT JOIN term_hits USING (subscription_id, post_id)
)
SELECT
    subscription_id,
    count(*) FILTER (fits AND by_term AND NOT by_place) AS term_only,
    count(*) FILTER (fits AND by_place AND NOT by_term) AS place_only,
    count(*) FILTER (fits AND by_term AND by_place) AS term_and_place,
    count(*) FILTER (NOT fits AND (by_term OR by_place)) AS other_language
FROM tests
GROUP BY subscription_id
