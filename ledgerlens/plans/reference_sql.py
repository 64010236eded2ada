"""Independent DuckDB SQL stating what some jobs return.

Each ``<query>.sql`` file beside this module is a complete DuckDB query over
views named after the feeds (``customer_master``, ``loan_labels``,
``transaction_ledger``, ``behavioral_log``, ``chat_turns``,
``narration_probes``). Shared building blocks (the typed ledger, the monthly
feature table) are written once below and spliced in where a file names them
as ``{typed_ledger}`` or ``{monthly}``. The test-suite runs each job in Spark
and its SQL in DuckDB over the same files and compares the rows.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

# The typed ledger: trimmed date text in either accepted layout, amount text
# of the accepted shape as decimal(18,2), month as the first day of date.
TYPED_LEDGER = r"""
typed_ledger AS (
  SELECT customer_id, transaction_id, d AS date, CAST(date_trunc('month', d) AS DATE) AS month,
         amt AS amount, direction, channel, narration_raw, true_category, ingested_at
  FROM (
    SELECT *,
      CASE WHEN regexp_full_match(trim(date), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
             THEN try_strptime(trim(date), '%Y-%m-%d %H:%M:%S')
           WHEN regexp_full_match(trim(date), '\d{4}-\d{2}-\d{2}')
             THEN try_strptime(trim(date), '%Y-%m-%d') END AS d,
      CASE WHEN regexp_full_match(trim(amount), '-?\d+(\.\d{1,2})?')
             THEN TRY_CAST(trim(amount) AS DECIMAL(18,2)) END AS amt
    FROM transaction_ledger) r
)"""

# Monthly (customer, month) aggregates over typed ledger rows ``src``.
_MONTHLY_BASE = r"""
SELECT customer_id, month, count(*) AS txn_count,
  count(*) FILTER (WHERE direction = 'credit') AS credit_count,
  CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS DOUBLE) AS credit_sum,
  CAST(coalesce(sum(-amount) FILTER (WHERE amount < 0), 0) AS DOUBLE) AS debit_sum,
  CAST(coalesce(max(amount) FILTER (WHERE amount > 0), 0) AS DOUBLE) AS max_credit,
  CAST(coalesce(max(-amount) FILTER (WHERE amount < 0), 0) AS DOUBLE) AS max_debit,
  {cats},
  count(*) FILTER (WHERE channel = 'UPI') AS upi_count,
  count(*) FILTER (WHERE channel = 'NEFT') AS neft_count,
  count(*) FILTER (WHERE channel = 'ECS') AS ecs_count
FROM {src} GROUP BY customer_id, month"""

_CATEGORIES = ["salary", "business_income", "emi", "rent", "discretionary", "bounce", "suspicious"]


def _monthly_base(src: str) -> str:
    cats = ",\n  ".join(
        f"count(*) FILTER (WHERE true_category = '{c}') AS {c}_count, "
        f"CAST(coalesce(sum(abs(amount)) FILTER (WHERE true_category = '{c}'), 0) AS DOUBLE) AS {c}_sum"
        for c in _CATEGORIES)
    return _MONTHLY_BASE.format(cats=cats, src=src)


def _monthly_ratios(src: str) -> str:
    shares = ", ".join(f"{c}_sum / (credit_sum + debit_sum + 1) AS {c}_share" for c in _CATEGORIES)
    return f"""
SELECT *, txn_count - credit_count AS debit_count, credit_sum - debit_sum AS net_flow,
  CASE WHEN credit_count > 0 THEN credit_sum / credit_count ELSE 0 END AS avg_credit,
  CASE WHEN txn_count - credit_count > 0 THEN debit_sum / (txn_count - credit_count) ELSE 0 END AS avg_debit,
  credit_sum + debit_sum AS total_flow,
  (credit_sum - debit_sum) / (credit_sum + 1) AS savings_rate,
  discretionary_sum / (debit_sum + 1) AS discretionary_ratio,
  bounce_count / greatest(txn_count, 1) AS bounce_rate,
  upi_count / greatest(txn_count, 1) AS upi_share,
  neft_count / greatest(txn_count, 1) AS neft_share,
  ecs_count / greatest(txn_count, 1) AS ecs_share,
  {shares}
FROM ({_monthly_base(src)}) b"""


MONTHLY = f"""
monthly AS (
  SELECT m.*, i.monthly_declared_income,
    m.emi_sum / (i.monthly_declared_income + 1) AS emi_to_income,
    m.rent_sum / (i.monthly_declared_income + 1) AS rent_to_income
  FROM ({_monthly_ratios("(SELECT * FROM typed_ledger WHERE date >= TIMESTAMP '2024-01-01 00:00:00' AND date <= TIMESTAMP '2025-05-31 00:00:00')")}) m
  LEFT JOIN (SELECT DISTINCT customer_id, declared_annual_income / 12 AS monthly_declared_income
             FROM customer_master) i USING (customer_id)
)"""

# Monthly rows over every dated ledger row (anomaly jobs).
MONTHLY_ALL = f"""
monthly_all AS (
  {_monthly_ratios("(SELECT * FROM typed_ledger WHERE date IS NOT NULL)")}
)"""

_TARGETS = ["txn_count", "net_flow", "savings_rate", "salary_sum", "emi_to_income"]


def _snapshot() -> str:
    cols = []
    outs = []
    for t in _TARGETS:
        cols.append(
            f"avg({t}) AS {t}_mean_7, coalesce(stddev_samp({t}), 0) AS {t}_std_7, "
            f"avg({t}) FILTER (WHERE month >= DATE '2024-11-01') AS {t}_last3, "
            f"avg({t}) FILTER (WHERE month <= DATE '2024-09-01') AS {t}_first3, "
            f"coalesce(CASE WHEN regr_count({t}, x) >= 2 THEN regr_slope({t}, x) END, 0) AS {t}_slope_7")
        outs.append(f"{t}_mean_7, {t}_std_7, {t}_last3, {t}_first3, "
                    f"{t}_last3 - {t}_first3 AS {t}_momentum, {t}_slope_7")
    return f"""
snapshot AS (
  SELECT customer_id, {", ".join(outs)}
  FROM (SELECT customer_id, {", ".join(cols)}
        FROM (SELECT *, epoch_us(CAST(month AS TIMESTAMP)) / 1e15 AS x FROM monthly
              WHERE month BETWEEN DATE '2024-07-01' AND DATE '2025-01-01') w
        GROUP BY customer_id) g
)"""


PROFILE = """
profile AS (
  SELECT customer_id, age,
    CASE WHEN age IS NULL THEN 'unknown' WHEN age <= 30 THEN '21_30' WHEN age <= 40 THEN '31_40'
         WHEN age <= 50 THEN '41_50' ELSE '51_60' END AS age_band,
    employment_tenure_months, relationship_tenure_years, declared_annual_income,
    CASE WHEN declared_annual_income IS NOT NULL THEN ln(1 + greatest(declared_annual_income, 0)) END AS log_income,
    declared_annual_income / 12 AS monthly_declared_income,
    existing_loan_count,
    CASE WHEN existing_loan_count > 0 THEN 1 ELSE 0 END AS has_any_existing_loan,
    CASE WHEN contains(lower(coalesce(existing_loan_types, '')), 'home') THEN 1 ELSE 0 END AS has_home_loan,
    CASE WHEN contains(lower(coalesce(existing_loan_types, '')), 'auto') THEN 1 ELSE 0 END AS has_auto_loan,
    CASE WHEN contains(lower(coalesce(existing_loan_types, '')), 'personal') THEN 1 ELSE 0 END AS has_personal_loan,
    CASE WHEN contains(lower(coalesce(existing_loan_types, '')), 'mortgage') THEN 1 ELSE 0 END AS has_mortgage_loan,
    bureau_score_proxy,
    CASE WHEN bureau_score_proxy IS NULL THEN 'unknown' WHEN bureau_score_proxy < 600 THEN 'lt_600'
         WHEN bureau_score_proxy < 700 THEN '600_699' WHEN bureau_score_proxy < 800 THEN '700_799'
         ELSE 'gte_800' END AS bureau_band,
    CASE WHEN occupation_type = 'salaried' THEN 1 ELSE 0 END AS occ_salaried,
    CASE WHEN occupation_type = 'self_employed' THEN 1 ELSE 0 END AS occ_self_emp,
    CASE WHEN occupation_type = 'business_owner' THEN 1 ELSE 0 END AS occ_business,
    CASE WHEN city_tier = 'metro' THEN 1 ELSE 0 END AS tier_metro,
    CASE WHEN city_tier = 'tier2' THEN 1 ELSE 0 END AS tier_2,
    CASE WHEN city_tier = 'tier3' THEN 1 ELSE 0 END AS tier_3,
    CASE WHEN residence_type = 'owned' THEN 1 ELSE 0 END AS residence_owned
  FROM (SELECT DISTINCT * FROM customer_master) c
)"""

REGULARITY = """
regularity AS (
  SELECT customer_id,
    count(*) FILTER (WHERE salary_sum > 0) AS salary_months_present,
    count(*) FILTER (WHERE emi_sum > 0) AS emi_months_present,
    count(*) FILTER (WHERE bounce_count > 0) AS bounce_months_present,
    count(*) FILTER (WHERE salary_sum = 0) AS zero_salary_months,
    min(savings_rate) AS min_savings_rate, max(savings_rate) AS max_savings_rate,
    min(salary_sum) AS min_salary_sum, max(salary_sum) AS max_salary_sum,
    coalesce(stddev_samp(salary_sum) / (avg(salary_sum) + 1), 0) AS salary_cv,
    count(*) FILTER (WHERE pos >= 4 AND m > 0 AND emi_count < m - 1) AS missed_emi_in_window,
    CAST(sum(suspicious_count) > 0 AS INTEGER) AS has_window_dressing,
    CAST(sum(bounce_count) > 0 AS INTEGER) AS has_bounce
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY month) AS pos,
          median(emi_count) OVER (PARTITION BY customer_id ORDER BY month
                                  ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS m
        FROM monthly WHERE month BETWEEN DATE '2024-07-01' AND DATE '2025-01-01') w
  GROUP BY customer_id
)"""

_Z = "CASE WHEN {s} IS NULL OR {s} = 0 THEN 0 ELSE least(greatest(({x} - {m}) / {s}, -3), 3) END"

STRESS = f"""
stress AS (
  SELECT customer_id, missed_emi_last3, bounce_sum_last3, savings_rate_last3, discretionary_ratio_last3,
    salary_momentum_last3, z_emi, z_bounce, z_savings, z_discretionary, z_salary, stress_score, stress_level,
    CAST(stress_level = 'low' AS INTEGER) AS stress_low, CAST(stress_level = 'medium' AS INTEGER) AS stress_medium,
    CAST(stress_level = 'high' AS INTEGER) AS stress_high, CAST(stress_level = 'high' AS INTEGER) AS is_stressed
  FROM (
    SELECT r.*, CASE WHEN rs <= c40 THEN 'low' WHEN rs <= c75 THEN 'medium' ELSE 'high' END AS stress_level
    FROM (SELECT *, round(stress_score, 6) AS rs FROM (
            SELECT *, 0.40 * z_bounce + 0.25 * z_savings + 0.20 * z_discretionary + 0.15 * z_salary AS stress_score
            FROM (
              SELECT c.*,
                {_Z.format(s="s1", x="missed_emi_last3", m="m1")} AS z_emi,
                {_Z.format(s="s2", x="bounce_sum_last3", m="m2")} AS z_bounce,
                {_Z.format(s="s3", x="-savings_rate_last3", m="m3")} AS z_savings,
                {_Z.format(s="s4", x="discretionary_ratio_last3", m="m4")} AS z_discretionary,
                {_Z.format(s="s5", x="-salary_momentum_last3", m="m5")} AS z_salary
              FROM stress_signals c, (
                SELECT avg(missed_emi_last3) AS m1, stddev_samp(missed_emi_last3) AS s1,
                  avg(bounce_sum_last3) AS m2, stddev_samp(bounce_sum_last3) AS s2,
                  avg(-savings_rate_last3) AS m3, stddev_samp(-savings_rate_last3) AS s3,
                  avg(discretionary_ratio_last3) AS m4, stddev_samp(discretionary_ratio_last3) AS s4,
                  avg(-salary_momentum_last3) AS m5, stddev_samp(-salary_momentum_last3) AS s5
                FROM stress_signals) st) z) sc) r,
         (SELECT quantile_cont(round(stress_score, 6), 0.40) AS c40,
                 quantile_cont(round(stress_score, 6), 0.75) AS c75
          FROM (SELECT 0.40 * z_bounce + 0.25 * z_savings + 0.20 * z_discretionary + 0.15 * z_salary AS stress_score
                FROM (SELECT {_Z.format(s="s2", x="bounce_sum_last3", m="m2")} AS z_bounce,
                        {_Z.format(s="s3", x="-savings_rate_last3", m="m3")} AS z_savings,
                        {_Z.format(s="s4", x="discretionary_ratio_last3", m="m4")} AS z_discretionary,
                        {_Z.format(s="s5", x="-salary_momentum_last3", m="m5")} AS z_salary
                      FROM stress_signals, (
                        SELECT avg(bounce_sum_last3) AS m2, stddev_samp(bounce_sum_last3) AS s2,
                          avg(-savings_rate_last3) AS m3, stddev_samp(-savings_rate_last3) AS s3,
                          avg(discretionary_ratio_last3) AS m4, stddev_samp(discretionary_ratio_last3) AS s4,
                          avg(-salary_momentum_last3) AS m5, stddev_samp(-salary_momentum_last3) AS s5
                        FROM stress_signals) st2) q1) q2) cuts
  ) lv
)"""

STRESS_SIGNALS = """
stress_signals AS (
  SELECT i.customer_id,
    CAST(coalesce(missed, 0) AS BIGINT) AS missed_emi_last3,
    CAST(coalesce(bounce, 0) AS BIGINT) AS bounce_sum_last3,
    coalesce(sav, 0.0) AS savings_rate_last3,
    coalesce(disc, 0.0) AS discretionary_ratio_last3,
    coalesce(sal_last, 0.0) - coalesce(sal_first, 0.0) AS salary_momentum_last3
  FROM (SELECT DISTINCT customer_id FROM customer_master) i LEFT JOIN (
    SELECT customer_id,
      count(*) FILTER (WHERE month BETWEEN DATE '2024-11-01' AND DATE '2025-01-01' AND emi_count = 0 AND prior >= 1) AS missed,
      sum(bounce_count) FILTER (WHERE month BETWEEN DATE '2024-11-01' AND DATE '2025-01-01') AS bounce,
      avg(savings_rate) FILTER (WHERE month BETWEEN DATE '2024-11-01' AND DATE '2025-01-01') AS sav,
      avg(discretionary_ratio) FILTER (WHERE month BETWEEN DATE '2024-11-01' AND DATE '2025-01-01') AS disc,
      avg(salary_sum) FILTER (WHERE month BETWEEN DATE '2024-11-01' AND DATE '2025-01-01') AS sal_last,
      avg(salary_sum) FILTER (WHERE month BETWEEN DATE '2024-07-01' AND DATE '2024-09-01') AS sal_first
    FROM (SELECT *, median(emi_count) OVER (PARTITION BY customer_id ORDER BY month
                                           ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS prior
          FROM monthly) h
    GROUP BY customer_id) sig USING (customer_id)
)"""

_PRODUCTS = ["personal", "home", "auto", "mortgage"]


def _behavior() -> str:
    prods = ",\n    ".join(
        f"count(*) FILTER (WHERE event_type = 'product_page_view' AND product_viewed = '{p}') AS pv_{p}, "
        f"count(*) FILTER (WHERE event_type = 'loan_calculator_used' AND product_viewed = '{p}') AS calc_{p}"
        for p in _PRODUCTS)
    interest = ", ".join(f"coalesce(pv_{p}, 0) + coalesce(calc_{p}, 0) AS interest_{p}" for p in _PRODUCTS)
    pv = ", ".join(f"coalesce(pv_{p}, 0) AS pv_{p}" for p in _PRODUCTS)
    calc = ", ".join(f"coalesce(calc_{p}, 0) AS calc_{p}" for p in _PRODUCTS)
    top = "greatest(" + ", ".join(f"interest_{p}" for p in _PRODUCTS) + ")"
    dom = ("CASE WHEN " + top + " = 0 THEN 'none' "
           + " ".join(f"WHEN interest_{p} = {top} THEN '{p}'" for p in _PRODUCTS) + " END")
    shares = ", ".join(f"interest_{p} / (total_product_interest + 1) AS interest_share_{p}" for p in _PRODUCTS)
    onehot = ", ".join(f"CAST(dominant_product = '{p}' AS INTEGER) AS dominant_{p}" for p in _PRODUCTS + ["none"])
    return f"""
ev_agg AS (
  SELECT customer_id, count(*) AS n_events,
    count(*) FILTER (WHERE event_type = 'app_login') AS login_count,
    count(*) FILTER (WHERE event_type = 'loan_calculator_used') AS calculator_count,
    count(*) FILTER (WHERE event_type = 'product_page_view') AS page_view_count,
    count(*) FILTER (WHERE event_type = 'customer_care_chat') AS chat_count,
    count(*) FILTER (WHERE event_type = 'sms_click') AS sms_click_count,
    count(DISTINCT CAST(timezone('UTC', "timestamp") AS DATE)) FILTER (WHERE event_type = 'app_login' AND "timestamp" IS NOT NULL) AS days,
    min(epoch("timestamp")) FILTER (WHERE event_type = 'app_login') AS first_login,
    max(epoch("timestamp")) FILTER (WHERE event_type = 'app_login') AS last_login,
    sum(session_duration_seconds) AS s_total, avg(session_duration_seconds) AS s_avg,
    median(session_duration_seconds) AS s_med, max(session_duration_seconds) AS s_max,
    count(session_duration_seconds) AS s_n,
    {prods}
  FROM behavioral_log GROUP BY customer_id
),
beh_base AS (
  SELECT i.customer_id, e.*,
    CAST(floor((last_login - first_login) / 86400) AS BIGINT) AS since_first_raw,
    CAST(floor((epoch(TIMESTAMPTZ '2025-06-30 00:00:00+00') - last_login) / 86400) AS BIGINT) AS since_last_raw
  FROM (SELECT DISTINCT customer_id FROM customer_master) i LEFT JOIN ev_agg e USING (customer_id)
),
activity AS (
  SELECT customer_id,
    coalesce(login_count, 0) AS login_count, coalesce(calculator_count, 0) AS calculator_count,
    coalesce(page_view_count, 0) AS page_view_count, coalesce(chat_count, 0) AS chat_count,
    coalesce(sms_click_count, 0) AS sms_click_count,
    coalesce(login_count, 0) + coalesce(calculator_count, 0) + coalesce(page_view_count, 0)
      + coalesce(chat_count, 0) + coalesce(sms_click_count, 0) AS total_events,
    coalesce(days, 0) AS login_days_active,
    coalesce(since_first_raw, 0) AS login_days_since_first,
    coalesce(since_last_raw, 0) AS login_days_since_last,
    coalesce(days, 0) / 6 AS login_freq_per_month,
    least(1.0, coalesce(days, 0) / (coalesce(since_first_raw, 0) + 1)) AS login_regularity,
    coalesce(s_total, 0.0) AS total_session_seconds, coalesce(s_avg, 0.0) AS avg_session_seconds,
    coalesce(s_med, 0.0) AS median_session_seconds, coalesce(s_max, 0.0) AS max_session_seconds,
    coalesce(s_n, 0) AS session_count
  FROM beh_base
),
interest AS (
  SELECT customer_id, pv_personal, pv_home, pv_auto, pv_mortgage, calc_personal, calc_home, calc_auto,
    calc_mortgage, interest_personal, interest_home, interest_auto, interest_mortgage, total_product_interest,
    {shares}, dominant_product, {onehot}
  FROM (SELECT *, {dom} AS dominant_product FROM (
          SELECT *, interest_personal + interest_home + interest_auto + interest_mortgage AS total_product_interest
          FROM (SELECT customer_id, {pv}, {calc}, {interest} FROM beh_base) a) b) c
),
fscore AS (
  SELECT customer_id,
    0.20 * ln(1 + coalesce(login_count, 0)) + 0.25 * ln(1 + coalesce(calculator_count, 0))
      + 0.20 * ln(1 + coalesce(page_view_count, 0)) + 0.15 * ln(1 + coalesce(chat_count, 0))
      + 0.10 * ln(1 + coalesce(sms_click_count, 0))
      + 0.10 * ln(1 + CASE WHEN s_avg IS NULL OR s_avg < 0 THEN 0 ELSE s_avg END) AS engagement_score,
    CASE WHEN coalesce(calculator_count, 0) >= 8 THEN 'application_intent'
         WHEN coalesce(calculator_count, 0) >= 2 THEN 'browsing'
         WHEN coalesce(login_count, 0) > 0 THEN 'logged_in' ELSE 'inactive' END AS funnel_stage,
    CASE WHEN coalesce(n_events, 0) > 0 THEN 1 ELSE 0 END AS has_behavior
  FROM beh_base
),
funnel AS (
  SELECT customer_id, engagement_score, funnel_stage,
    CAST(funnel_stage = 'application_intent' AS INTEGER) AS funnel_application_intent,
    CAST(funnel_stage = 'browsing' AS INTEGER) AS funnel_browsing,
    CAST(funnel_stage = 'logged_in' AS INTEGER) AS funnel_logged_in,
    CAST(funnel_stage = 'inactive' AS INTEGER) AS funnel_inactive,
    has_behavior,
    CAST(round(engagement_score, 6) >= (SELECT quantile_cont(round(engagement_score, 6), 0.75) FROM fscore) AS INTEGER) AS is_highly_engaged
  FROM fscore
)"""


LIFE_STAGE = """
life_stage AS (
  SELECT customer_id, life_stage,
    CASE WHEN life_stage IN ('debt_stressed', 'unclassified') THEN 0 ELSE 1 END AS is_loan_target,
    CAST(life_stage = 'debt_stressed' AS INTEGER) AS stage_debt_stressed,
    CAST(life_stage = 'mortgage_holder' AS INTEGER) AS stage_mortgage_holder,
    CAST(life_stage = 'young_renter' AS INTEGER) AS stage_young_renter,
    CAST(life_stage = 'young_owner_no_debt' AS INTEGER) AS stage_young_owner_no_debt,
    CAST(life_stage = 'young_family' AS INTEGER) AS stage_young_family,
    CAST(life_stage = 'established_borrower' AS INTEGER) AS stage_established_borrower,
    CAST(life_stage = 'established_saver' AS INTEGER) AS stage_established_saver,
    CAST(life_stage = 'pre_retiree' AS INTEGER) AS stage_pre_retiree,
    CAST(life_stage = 'unclassified' AS INTEGER) AS stage_unclassified
  FROM (
    SELECT p.customer_id,
      CASE WHEN coalesce(s.emi_to_income_mean_7 > 0.4, false) OR coalesce(r.has_bounce = 1, false)
                OR coalesce(r.missed_emi_in_window > 0, false) THEN 'debt_stressed'
           WHEN p.has_home_loan = 1 OR p.has_mortgage_loan = 1 THEN 'mortgage_holder'
           WHEN coalesce(p.age <= 30, false) AND p.residence_owned = 0 THEN 'young_renter'
           WHEN coalesce(p.age <= 30, false) AND coalesce(p.existing_loan_count, 0) = 0 THEN 'young_owner_no_debt'
           WHEN coalesce(p.age > 30 AND p.age <= 45, false) AND coalesce(p.existing_loan_count, 0) = 0 THEN 'young_family'
           WHEN coalesce(p.existing_loan_count, 0) >= 1 AND coalesce(p.age <= 50, false) THEN 'established_borrower'
           WHEN coalesce(p.age > 45, false) AND coalesce(p.existing_loan_count, 0) = 0
                AND coalesce(s.savings_rate_mean_7 > 0.15, false) THEN 'established_saver'
           WHEN coalesce(p.age > 50, false) AND coalesce(p.existing_loan_count, 0) <= 1 THEN 'pre_retiree'
           ELSE 'unclassified' END AS life_stage
    FROM profile p LEFT JOIN regularity r USING (customer_id) LEFT JOIN snapshot s USING (customer_id)) x
)"""

APPLIED = """
applied AS (
  SELECT customer_id, max(applied_flag) AS applied, max(converted_flag) AS converted
  FROM loan_labels GROUP BY customer_id
)"""

USER_TURNS = """
user_turns AS (
  SELECT DISTINCT * FROM chat_turns WHERE role = 'user' AND text IS NOT NULL
)"""

FRAGMENTS = {"typed_ledger": TYPED_LEDGER, "monthly": MONTHLY, "monthly_all": MONTHLY_ALL,
             "snapshot": _snapshot(), "profile": PROFILE, "regularity": REGULARITY,
             "stress_signals": STRESS_SIGNALS, "stress": STRESS, "behavior": _behavior(),
             "life_stage": LIFE_STAGE, "applied": APPLIED, "user_turns": USER_TURNS}


def reference_sql(name: str) -> str:
    """The DuckDB query of job ``name`` with shared blocks spliced in."""
    text = (_HERE / f"{name}.sql").read_text()
    for key, frag in FRAGMENTS.items():
        text = text.replace("{" + key + "}", frag.strip())
    return text


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
