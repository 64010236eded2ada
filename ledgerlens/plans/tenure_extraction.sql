WITH {user_turns},
u AS (SELECT conv_id, turn, text,
        regexp_extract(translate(lower(text), '०१२३४५६७८९', '0123456789'),
          '([0-9]+(\.[0-9]+)?)\s*(years|year|yrs|yr|वर्षों|वर्ष|साल|વર્ષો|વર્ષ|বছর|సంవత్సరాలు|ஆண்டுகள்|ವರ್ಷ|വർഷം|ਸਾਲ|ବର୍ଷ)', 1) AS n
      FROM user_turns),
v AS (SELECT *, CASE WHEN n <> '' THEN CAST(n AS DOUBLE) END AS y FROM u)
SELECT conv_id, turn, text, CASE WHEN y > 0 AND y <= 30 THEN y END AS years, coalesce(y > 0 AND y <= 30, false) AS found FROM v
