-- Label percentages over the full store.
WITH u AS (
  SELECT seq, text, topic, timestamp, sentiment, make_timestamp(CAST(trunc(timestamp * 1000000) AS BIGINT)) AS datetime
  FROM stored_posts
  WHERE timestamp IS NOT NULL AND NOT isnan(timestamp) AND timestamp BETWEEN -9223372036 AND 9223372036
)
SELECT coalesce(count(*) FILTER (WHERE sentiment = 'POSITIF') / nullif(count(*), 0) * 100, 0.0) AS pos_pct,
       coalesce(count(*) FILTER (WHERE sentiment = 'NEGATIF') / nullif(count(*), 0) * 100, 0.0) AS neg_pct,
       coalesce(count(*) FILTER (WHERE sentiment = 'NEUTRE') / nullif(count(*), 0) * 100, 0.0) AS neu_pct,
       count(*)::BIGINT AS total
FROM u
