WITH genuine AS (
    SELECT card_id, amount, transaction_dt, postcode,
           CASE WHEN regexp_full_match(transaction_dt, '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(transaction_dt, '%d-%m-%Y %H:%M:%S') END AS ts
    FROM txn_history
    WHERE lower(status) = 'genuine'
),
ranked AS (
    SELECT card_id, amount, transaction_dt, postcode,
           rank() OVER (PARTITION BY card_id ORDER BY ts DESC) AS rank
    FROM genuine
    WHERE ts IS NOT NULL
),
recent AS (SELECT * FROM ranked WHERE rank <= 9),
stats AS (
    SELECT card_id, avg(amount) AS mov_avg, stddev_pop(amount) AS std
    FROM recent
    GROUP BY card_id
),
latest AS (
    SELECT card_id, postcode, transaction_dt
    FROM (
        SELECT card_id, postcode, transaction_dt,
               row_number() OVER (PARTITION BY card_id ORDER BY postcode DESC NULLS LAST) AS pick
        FROM recent
        WHERE rank = 1
    ) t
    WHERE pick = 1
)
SELECT s.card_id,
       TRY_CAST(CAST(s.mov_avg + 3 * s.std AS VARCHAR) AS DECIMAL(12, 2)) AS ucl,
       l.postcode,
       l.transaction_dt
FROM stats s JOIN latest l ON s.card_id = l.card_id
