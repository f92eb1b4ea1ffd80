-- Posts per minute of the window, dense from first to last occupied minute.
WITH cut AS (SELECT * FROM stored_posts ORDER BY seq DESC LIMIT 2000),
w AS (
  SELECT seq, text, topic, timestamp, sentiment,
         make_timestamp(CAST(trunc(timestamp * 1000000) AS BIGINT)) AS datetime
  FROM cut
  WHERE timestamp IS NOT NULL AND NOT isnan(timestamp)
    AND timestamp BETWEEN -9223372036 AND 9223372036
)
,
b AS (SELECT CAST(floor(epoch_us(datetime) / 60000000) AS BIGINT) AS k FROM w),
spine AS (SELECT unnest(range(min(k), max(k) + 1)) AS k FROM b)
SELECT make_timestamp(spine.k * 60000000) AS datetime, count(b.k)::BIGINT AS nb_messages
FROM spine LEFT JOIN b ON b.k = spine.k GROUP BY spine.k
