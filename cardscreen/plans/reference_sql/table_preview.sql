SELECT topic, kafka_partition, kafka_offset, kafka_ts, msg_key, value
FROM txn_messages
ORDER BY topic, kafka_partition, kafka_offset
LIMIT 10
