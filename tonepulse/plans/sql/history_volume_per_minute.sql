-- Posts per minute of the reporting period, every minute present.
WITH u AS (
  SELECT seq, text, topic, timestamp, sentiment, make_timestamp(CAST(trunc(timestamp * 1000000) AS BIGINT)) AS datetime
  FROM stored_posts
  WHERE timestamp IS NOT NULL AND NOT isnan(timestamp) AND timestamp BETWEEN -9223372036 AND 9223372036
)
,
spine AS (SELECT unnest(range(CAST(epoch(TIMESTAMP '2025-06-01') / 60 AS BIGINT), CAST(epoch(TIMESTAMP '2025-06-15') / 60 AS BIGINT))) AS k),
b AS (SELECT CAST(floor(epoch_us(datetime) / 60000000) AS BIGINT) AS k FROM u)
SELECT make_timestamp(spine.k * 60000000) AS datetime, count(b.k)::BIGINT AS nb_messages
FROM spine LEFT JOIN b USING (k) GROUP BY spine.k
