SELECT p.id AS payment_id, a.amount,
       CASE WHEN a.amount IS NULL THEN 'invalid' WHEN a.rounded THEN 'rounded' ELSE 'exact' END
           AS outcome
FROM current_payments p
LEFT JOIN payment_amounts a ON a.raw_amount = p.amount
