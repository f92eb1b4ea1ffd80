-- The 50 newest window posts by event time.
WITH cut AS (SELECT * FROM stored_posts ORDER BY seq DESC LIMIT 2000),
w AS (
  SELECT seq, text, topic, timestamp, sentiment,
         make_timestamp(CAST(trunc(timestamp * 1000000) AS BIGINT)) AS datetime
  FROM cut
  WHERE timestamp IS NOT NULL AND NOT isnan(timestamp)
    AND timestamp BETWEEN -9223372036 AND 9223372036
)
SELECT CAST(row_number() OVER (ORDER BY datetime DESC, seq DESC) AS INTEGER) AS position, datetime, topic, sentiment, text
FROM w ORDER BY datetime DESC, seq DESC LIMIT 50
