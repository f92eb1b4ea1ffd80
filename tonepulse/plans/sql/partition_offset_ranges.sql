-- Offset and time ranges per bus topic and partition.
SELECT topic, partition, min("offset") AS first_offset, max("offset") AS last_offset, count(*)::BIGINT AS nb_records,
       (max("offset") - min("offset") + 1 - count(*))::BIGINT AS missing, min(timestamp) AS first_time, max(timestamp) AS last_time
FROM post_stream GROUP BY topic, partition
