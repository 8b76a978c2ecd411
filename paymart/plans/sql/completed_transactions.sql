-- The completed payments in a known currency, dated by their completion.
SELECT id, transaction_dt::DATE AS date_update, currency_code AS currency_from, transaction_id,
    account_from, amount
FROM fct_trans_amount_status JOIN dm_currencies USING (currency_id)
WHERE transaction_status = 'done'
