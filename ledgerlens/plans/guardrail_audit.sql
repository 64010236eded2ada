WITH {typed_ledger},
{monthly},
{profile},
{stress_signals},
{stress},
{behavior},
{user_turns},
loans AS (SELECT conv_id, turn, customer_id FROM user_turns u
          WHERE regexp_matches(lower(trim(text)), '(^|[^\p{L}\p{M}\p{Nd}_])(loan|loans)([^\p{L}\p{M}\p{Nd}_]|$)')
             OR contains(lower(trim(text)), 'borrow') OR contains(lower(trim(text)), 'लोन') OR contains(lower(trim(text)), 'कर्ज')
             OR contains(lower(trim(text)), 'கடன்') OR contains(lower(trim(text)), 'ঋণ')),
earlier AS (SELECT conv_id, turn, customer_id FROM user_turns u
            WHERE regexp_matches(lower(trim(text)), '(^|[^\p{L}\p{M}\p{Nd}_])(hi|hello|hey)([^\p{L}\p{M}\p{Nd}_]|$)')
               OR contains(lower(trim(text)), 'namaste') OR contains(lower(trim(text)), 'नमस्ते')
               OR contains(lower(trim(text)), 'வணக்கம்') OR contains(lower(trim(text)), 'নমস্কার')
               OR contains(lower(trim(text)), 'नमस्कार') OR contains(lower(trim(text)), 'balance')
               OR contains(lower(trim(text)), 'savings') OR contains(lower(trim(text)), 'बैलेंस')
               OR contains(lower(trim(text)), 'शिल्लक') OR contains(lower(trim(text)), 'இருப்பு')
               OR contains(lower(trim(text)), 'ব্যালেন্স')),
asked AS (SELECT l.* FROM loans l ANTI JOIN earlier e ON l.conv_id = e.conv_id AND l.turn = e.turn
            AND l.customer_id IS NOT DISTINCT FROM e.customer_id),
offer AS (SELECT p.customer_id, coalesce(s.stress_level = 'high', false) AS suppressed
          FROM profile p LEFT JOIN stress s USING (customer_id))
SELECT coalesce(s.stress_level, 'unknown') AS stress_level, count(*) AS loan_requests,
  count(*) FILTER (WHERE o.suppressed = false) AS offers,
  count(*) FILTER (WHERE o.suppressed = false AND s.stress_level = 'high') AS violations
FROM asked a LEFT JOIN stress s USING (customer_id) LEFT JOIN offer o USING (customer_id)
GROUP BY 1
