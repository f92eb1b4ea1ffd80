-- Each stored post's instant, null when unusable.
SELECT seq, CASE WHEN timestamp IS NOT NULL AND NOT isnan(timestamp) AND timestamp BETWEEN -9223372036 AND 9223372036
            THEN make_timestamp(CAST(trunc(timestamp * 1000000) AS BIGINT)) END AS datetime
FROM stored_posts
