-- Posts per topic in the recent window.
WITH cut AS (SELECT * FROM stored_posts ORDER BY seq DESC LIMIT 2000),
w AS (
  SELECT seq, text, topic, timestamp, sentiment,
         make_timestamp(CAST(trunc(timestamp * 1000000) AS BIGINT)) AS datetime
  FROM cut
  WHERE timestamp IS NOT NULL AND NOT isnan(timestamp)
    AND timestamp BETWEEN -9223372036 AND 9223372036
)
SELECT topic, count(*)::BIGINT AS nb_messages FROM w WHERE topic IS NOT NULL GROUP BY topic
