SELECT card_id, member_id, amount, postcode, pos_id, transaction_dt, status
FROM txn_history
WHERE lower(status) = 'genuine'
  AND (CASE WHEN regexp_full_match(transaction_dt, '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(transaction_dt, '%d-%m-%Y %H:%M:%S') END) IS NULL
