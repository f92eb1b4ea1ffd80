-- Stored posts with a usable event time.
SELECT seq, text, topic, timestamp, sentiment, make_timestamp(CAST(trunc(timestamp * 1000000) AS BIGINT)) AS datetime
FROM stored_posts
WHERE timestamp IS NOT NULL AND NOT isnan(timestamp) AND timestamp BETWEEN -9223372036 AND 9223372036
