-- Daily positive share per topic and its change from the topic's previous day.
WITH u AS (
  SELECT seq, text, topic, timestamp, sentiment, make_timestamp(CAST(trunc(timestamp * 1000000) AS BIGINT)) AS datetime
  FROM stored_posts
  WHERE timestamp IS NOT NULL AND NOT isnan(timestamp) AND timestamp BETWEEN -9223372036 AND 9223372036
)
,
d AS (
  SELECT topic, CAST(datetime AS DATE) AS day, count(*)::BIGINT AS nb_messages,
         count(*) FILTER (WHERE sentiment = 'POSITIF') / count(*) * 100 AS pos_pct
  FROM u WHERE topic IS NOT NULL GROUP BY ALL
)
SELECT topic, day, nb_messages, pos_pct, pos_pct - lag(pos_pct) OVER (PARTITION BY topic ORDER BY day) AS pos_pct_change FROM d
