-- A fact is in the shadow if its day was exchanged exactly once.
SELECT id,
    if((event_date BETWEEN DATE '2022-09-01' AND DATE '2022-09-20')
        <> (event_date BETWEEN DATE '2022-09-15' AND DATE '2022-09-25'), 'shadow', 'live') AS side,
    event_date, amount
FROM (SELECT *, transaction_dt::DATE AS event_date FROM fct_trans_amount_status)
