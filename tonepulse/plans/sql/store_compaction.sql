-- The compacted store holds exactly the stored rows.
SELECT seq, doc_id, text, topic, timestamp, sentiment FROM stored_posts
