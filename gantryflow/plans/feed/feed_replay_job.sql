SELECT msg_id, topic, partition_no, offset_no,
       row_number() OVER (PARTITION BY topic, partition_no ORDER BY offset_no, msg_id) AS send_no, payload
FROM passage_feed
WHERE offset_no > 27133
