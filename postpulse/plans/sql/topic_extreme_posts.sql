SELECT
    topic,
    post_id,
    sentiment,
    row_number() OVER (PARTITION BY topic, sentiment ORDER BY abs(polarity) DESC, post_id)::INTEGER
        AS rank,
    polarity,
    text
FROM (SELECT DISTINCT * FROM scored_topic_posts WHERE sentiment <> 'neutral')
QUALIFY rank <= 10
