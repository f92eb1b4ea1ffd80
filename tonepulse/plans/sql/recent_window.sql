-- The recent window: 2,000 newest rows by seq, stored columns unchanged.
SELECT seq, text, topic, timestamp, sentiment FROM stored_posts ORDER BY seq DESC LIMIT 2000
