SELECT nullif(card_id, '') AS card_id,
       nullif(member_id, '') AS member_id,
       amount,
       nullif(postcode, '') AS postcode,
       nullif(pos_id, '') AS pos_id,
       nullif(transaction_dt, '') AS transaction_dt,
       nullif(status, '') AS status
FROM txn_history
