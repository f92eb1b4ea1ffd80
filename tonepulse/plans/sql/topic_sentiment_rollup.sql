-- Counts by topic and label with subtotals.
WITH u AS (
  SELECT seq, text, topic, timestamp, sentiment, make_timestamp(CAST(trunc(timestamp * 1000000) AS BIGINT)) AS datetime
  FROM stored_posts
  WHERE timestamp IS NOT NULL AND NOT isnan(timestamp) AND timestamp BETWEEN -9223372036 AND 9223372036
)
SELECT 'pair' AS level, topic, sentiment, count(*)::BIGINT AS nb_messages FROM u WHERE topic IS NOT NULL GROUP BY topic, sentiment
UNION ALL SELECT 'topic', topic, NULL, count(*)::BIGINT FROM u WHERE topic IS NOT NULL GROUP BY topic
UNION ALL SELECT 'sentiment', NULL, sentiment, count(*)::BIGINT FROM u GROUP BY sentiment
UNION ALL SELECT 'all', NULL, NULL, count(*)::BIGINT FROM u
