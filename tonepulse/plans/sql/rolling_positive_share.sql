-- Positive share over the trailing hour for every minute of the period.
WITH u AS (
  SELECT seq, text, topic, timestamp, sentiment, make_timestamp(CAST(trunc(timestamp * 1000000) AS BIGINT)) AS datetime
  FROM stored_posts
  WHERE timestamp IS NOT NULL AND NOT isnan(timestamp) AND timestamp BETWEEN -9223372036 AND 9223372036
)
,
spine AS (SELECT unnest(range(CAST(epoch(TIMESTAMP '2025-06-01') / 60 AS BIGINT), CAST(epoch(TIMESTAMP '2025-06-15') / 60 AS BIGINT))) AS k),
b AS (SELECT CAST(floor(epoch_us(datetime) / 60000000) AS BIGINT) AS k, sentiment FROM u)
SELECT make_timestamp(spine.k * 60000000) AS minute, count(b.k)::BIGINT AS nb_messages,
       coalesce(count(*) FILTER (WHERE b.sentiment = 'POSITIF') / nullif(count(b.k), 0) * 100, 0.0) AS pos_pct
FROM spine LEFT JOIN b ON b.k BETWEEN spine.k - 59 AND spine.k GROUP BY spine.k
