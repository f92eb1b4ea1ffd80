-- The stored posts unchanged.
SELECT seq, doc_id, text, topic, timestamp, sentiment FROM stored_posts
