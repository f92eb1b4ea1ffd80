-- Positive percentage per five minutes of the reporting period.
WITH u AS (
  SELECT seq, text, topic, timestamp, sentiment, make_timestamp(CAST(trunc(timestamp * 1000000) AS BIGINT)) AS datetime
  FROM stored_posts
  WHERE timestamp IS NOT NULL AND NOT isnan(timestamp) AND timestamp BETWEEN -9223372036 AND 9223372036
)
,
spine AS (SELECT unnest(range(CAST(epoch(TIMESTAMP '2025-06-01') / 300 AS BIGINT), CAST(epoch(TIMESTAMP '2025-06-15') / 300 AS BIGINT))) AS k),
b AS (SELECT CAST(floor(epoch_us(datetime) / 300000000) AS BIGINT) AS k, sentiment FROM u)
SELECT make_timestamp(spine.k * 300000000) AS datetime,
       coalesce(count(*) FILTER (WHERE b.sentiment = 'POSITIF') / nullif(count(b.k), 0) * 100, 0.0) AS pos_pct
FROM spine LEFT JOIN b USING (k) GROUP BY spine.k
