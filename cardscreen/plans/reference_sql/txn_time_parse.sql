WITH parsed AS (
    SELECT card_id, transaction_dt,
           CASE WHEN regexp_full_match(transaction_dt, '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(transaction_dt, '%d-%m-%Y %H:%M:%S') END AS transaction_ts
    FROM txn_history
)
SELECT card_id, transaction_dt, transaction_ts, CAST(epoch(transaction_ts) AS BIGINT) AS epoch_s
FROM parsed
