-- Each label's percentage within its topic over the full store.
WITH u AS (
  SELECT seq, text, topic, timestamp, sentiment, make_timestamp(CAST(trunc(timestamp * 1000000) AS BIGINT)) AS datetime
  FROM stored_posts
  WHERE timestamp IS NOT NULL AND NOT isnan(timestamp) AND timestamp BETWEEN -9223372036 AND 9223372036
)
SELECT topic, sentiment, count(*)::BIGINT AS nb_messages, count(*) / sum(count(*)) OVER (PARTITION BY topic) * 100 AS pct
FROM u WHERE topic IS NOT NULL GROUP BY topic, sentiment
