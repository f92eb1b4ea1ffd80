-- Posts per topic per occupied five-minute bucket.
WITH u AS (
  SELECT seq, text, topic, timestamp, sentiment, make_timestamp(CAST(trunc(timestamp * 1000000) AS BIGINT)) AS datetime
  FROM stored_posts
  WHERE timestamp IS NOT NULL AND NOT isnan(timestamp) AND timestamp BETWEEN -9223372036 AND 9223372036
)
SELECT make_timestamp(CAST(floor(epoch_us(datetime) / 300000000) AS BIGINT) * 300000000) AS bucket, topic, count(*)::BIGINT AS nb_messages
FROM u WHERE topic IS NOT NULL GROUP BY ALL
