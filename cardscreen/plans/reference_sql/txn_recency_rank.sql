WITH genuine AS (
    SELECT card_id, amount, transaction_dt, postcode,
           CASE WHEN regexp_full_match(transaction_dt, '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(transaction_dt, '%d-%m-%Y %H:%M:%S') END AS ts
    FROM txn_history
    WHERE lower(status) = 'genuine'
)
SELECT card_id, amount, transaction_dt, postcode,
       CAST(rank() OVER (PARTITION BY card_id ORDER BY ts DESC) AS INTEGER) AS rank
FROM genuine
WHERE ts IS NOT NULL
