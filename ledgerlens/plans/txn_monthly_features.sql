WITH {typed_ledger},
{monthly}
SELECT customer_id, month, txn_count, credit_count, debit_count, credit_sum, debit_sum, max_credit, max_debit,
  net_flow, avg_credit, avg_debit, salary_count, salary_sum, business_income_count, business_income_sum,
  emi_count, emi_sum, rent_count, rent_sum, discretionary_count, discretionary_sum, bounce_count, bounce_sum,
  suspicious_count, suspicious_sum, upi_count, neft_count, ecs_count, total_flow, savings_rate,
  discretionary_ratio, bounce_rate, upi_share, neft_share, ecs_share, salary_share, business_income_share,
  emi_share, rent_share, discretionary_share, bounce_share, suspicious_share, monthly_declared_income,
  emi_to_income, rent_to_income
FROM monthly
