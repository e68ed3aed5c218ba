SELECT topic, kafka_partition, kafka_offset,
       CAST(row_number() OVER (ORDER BY kafka_ts, topic, kafka_partition, kafka_offset) AS BIGINT) AS seq
FROM txn_messages
