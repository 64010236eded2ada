WITH {profile}
SELECT customer_id, age, age_band, employment_tenure_months, relationship_tenure_years, declared_annual_income,
  log_income, monthly_declared_income, existing_loan_count, has_any_existing_loan, has_home_loan, has_auto_loan,
  has_personal_loan, has_mortgage_loan, bureau_score_proxy, bureau_band, occ_salaried, occ_self_emp, occ_business,
  tier_metro, tier_2, tier_3, residence_owned
FROM profile
