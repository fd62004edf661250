SELECT post_id, topic, count(*)::INTEGER AS hits, list_sort(list(DISTINCT tag)) AS tags
FROM distinct_posts JOIN text_tag_hits USING (text)
GROUP BY ALL
