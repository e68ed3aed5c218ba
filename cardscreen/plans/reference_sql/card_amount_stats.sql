WITH genuine AS (
    SELECT card_id, amount,
           CASE WHEN regexp_full_match(transaction_dt, '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(transaction_dt, '%d-%m-%Y %H:%M:%S') END AS ts
    FROM txn_history
    WHERE lower(status) = 'genuine'
),
ranked AS (
    SELECT card_id, amount, rank() OVER (PARTITION BY card_id ORDER BY ts DESC) AS rank
    FROM genuine
    WHERE ts IS NOT NULL
)
SELECT card_id, avg(amount) AS mov_avg, stddev_pop(amount) AS std
FROM ranked
WHERE rank <= 9
GROUP BY card_id
