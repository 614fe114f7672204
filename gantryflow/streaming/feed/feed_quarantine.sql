-- uses: checked_messages
SELECT msg_id, topic, partition_no, offset_no, reason, payload FROM checked_messages WHERE reason IS NOT NULL
