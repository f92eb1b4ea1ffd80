-- Posts per UTC day, topic and label.
WITH u AS (
  SELECT seq, text, topic, timestamp, sentiment, make_timestamp(CAST(trunc(timestamp * 1000000) AS BIGINT)) AS datetime
  FROM stored_posts
  WHERE timestamp IS NOT NULL AND NOT isnan(timestamp) AND timestamp BETWEEN -9223372036 AND 9223372036
)
SELECT CAST(datetime AS DATE) AS day, topic, sentiment, count(*)::BIGINT AS nb_messages
FROM u WHERE topic IS NOT NULL GROUP BY ALL
