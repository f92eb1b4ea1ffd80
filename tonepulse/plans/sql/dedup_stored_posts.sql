-- One row per group of copies, the smallest seq kept.
SELECT min(seq) AS seq, arg_min(doc_id, seq) AS doc_id, text, topic, timestamp, sentiment, count(*)::BIGINT AS copies
FROM stored_posts GROUP BY text, topic, timestamp, sentiment
