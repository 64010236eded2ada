WITH {typed_ledger},
{monthly}
SELECT customer_id, month, 'money_in' AS series, credit_sum AS value FROM monthly
UNION ALL SELECT customer_id, month, 'money_out', debit_sum FROM monthly
UNION ALL SELECT customer_id, month, 'savings_rate', savings_rate FROM monthly
