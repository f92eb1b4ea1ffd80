-- Per-minute counts by topic and label, null topic its own group.
WITH u AS (
  SELECT seq, text, topic, timestamp, sentiment, make_timestamp(CAST(trunc(timestamp * 1000000) AS BIGINT)) AS datetime
  FROM stored_posts
  WHERE timestamp IS NOT NULL AND NOT isnan(timestamp) AND timestamp BETWEEN -9223372036 AND 9223372036
)
SELECT make_timestamp(CAST(floor(epoch_us(datetime) / 60000000) AS BIGINT) * 60000000) AS minute, topic, sentiment, count(*)::BIGINT AS nb_messages
FROM u GROUP BY ALL
