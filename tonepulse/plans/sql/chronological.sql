-- Window rows ordered by event time, ties by seq.
WITH cut AS (SELECT * FROM stored_posts ORDER BY seq DESC LIMIT 2000),
w AS (
  SELECT seq, text, topic, timestamp, sentiment,
         make_timestamp(CAST(trunc(timestamp * 1000000) AS BIGINT)) AS datetime
  FROM cut
  WHERE timestamp IS NOT NULL AND NOT isnan(timestamp)
    AND timestamp BETWEEN -9223372036 AND 9223372036
)
SELECT row_number() OVER (ORDER BY datetime, seq)::BIGINT AS position, seq, datetime, topic, sentiment, text FROM w
