SELECT row_number() OVER (ORDER BY n DESC, key)::INTEGER AS rank, key, n
FROM (SELECT sentiment || '|' || topic AS key, count(*) AS n FROM scored_topic_posts GROUP BY ALL)
QUALIFY rank <= 10
