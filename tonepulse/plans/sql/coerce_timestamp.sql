-- Timestamp as a double, NaN as null.
SELECT seq, CASE WHEN isnan(timestamp) THEN NULL ELSE timestamp END AS timestamp_num FROM stored_posts
