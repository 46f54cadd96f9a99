SELECT * EXCLUDE (rule_name)
FROM clean_payments
SEMI JOIN dim_customer_load USING (user_id)
WHERE rule_name IS NULL AND date_key BETWEEN 20200101 AND 20301231
QUALIFY payment_id = min(payment_id) OVER (PARTITION BY provider_transaction_id)
