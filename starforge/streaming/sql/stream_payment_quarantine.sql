SELECT payment_id, polled_at, order_id, amount, coalesce(rule_name, 'clean') AS outcome
FROM payment_states
