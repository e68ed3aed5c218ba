SELECT card_id, amount, transaction_dt, postcode
FROM txn_history
WHERE lower(status) = 'genuine'
