-- The store read back: every stored row with its batch id floor(seq / 1000).
SELECT CAST(floor(seq / 1000) AS BIGINT) AS batch_id, seq, doc_id, text, topic, timestamp, sentiment FROM stored_posts
