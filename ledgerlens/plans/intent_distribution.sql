WITH {user_turns},
u AS (SELECT DISTINCT * FROM chat_turns WHERE role = 'user'),
o AS (SELECT *, row_number() OVER (PARTITION BY conv_id ORDER BY turn, sent_at, text NULLS FIRST) AS k FROM u),
ch AS (SELECT conv_id, min(k) FILTER (WHERE trim(text) IN ('1', '2', '3', '4', '5')) AS ck FROM o GROUP BY conv_id),
lang AS (SELECT ch.conv_id, o.turn AS choice_turn,
           CASE trim(o.text) WHEN '1' THEN 'en' WHEN '2' THEN 'hi' WHEN '3' THEN 'ta' WHEN '4' THEN 'mr' WHEN '5' THEN 'bn' END AS language
         FROM ch JOIN o ON o.conv_id = ch.conv_id AND o.k = ch.ck),
ui AS (SELECT conv_id, turn, lower(trim(text)) AS x FROM user_turns),
it AS (SELECT conv_id, turn,
  CASE WHEN regexp_matches(x, '(^|[^\p{L}\p{M}\p{Nd}_])(hi|hello|hey)([^\p{L}\p{M}\p{Nd}_]|$)') OR contains(x, 'namaste')
            OR contains(x, 'नमस्ते') OR contains(x, 'வணக்கம்') OR contains(x, 'নমস্কার') OR contains(x, 'नमस्कार') THEN 'greet'
       WHEN contains(x, 'balance') OR contains(x, 'savings') OR contains(x, 'बैलेंस') OR contains(x, 'शिल्लक')
            OR contains(x, 'இருப்பு') OR contains(x, 'ব্যালেন্স') THEN 'balance'
       WHEN regexp_matches(x, '(^|[^\p{L}\p{M}\p{Nd}_])(loan|loans)([^\p{L}\p{M}\p{Nd}_]|$)') OR contains(x, 'borrow')
            OR contains(x, 'लोन') OR contains(x, 'कर्ज') OR contains(x, 'கடன்') OR contains(x, 'ঋণ') THEN 'loan'
       WHEN regexp_matches(x, '(^|[^\p{L}\p{M}\p{Nd}_])emi([^\p{L}\p{M}\p{Nd}_]|$)') OR contains(x, 'installment')
            OR contains(x, 'ईएमआई') OR regexp_matches(x, 'ई.एम.आई') THEN 'emi'
       WHEN regexp_matches(x, '(^|[^\p{L}\p{M}\p{Nd}_])upi([^\p{L}\p{M}\p{Nd}_]|$)') OR contains(x, 'यूपीआई') OR contains(x, 'यूपीआय') THEN 'upi'
       WHEN contains(x, 'help') OR contains(x, 'मदद') OR contains(x, 'உதவி') OR contains(x, 'সাহায্য') THEN 'help'
       WHEN contains(x, 'bye') OR contains(x, 'अलविदा') OR contains(x, 'विदाई') OR contains(x, 'பை') THEN 'bye'
       WHEN contains(x, 'agent') OR contains(x, 'human') OR contains(x, 'representative') OR contains(x, 'एजेंट') OR contains(x, 'முகவர்') THEN 'agent'
       WHEN contains(x, 'fraud') OR contains(x, 'unauthorized') OR contains(x, 'suspicious') OR contains(x, 'धोखा')
            OR contains(x, 'मोषक') THEN 'fraud'
       ELSE 'unknown' END AS intent FROM ui),
j AS (SELECT lang.language, it.intent FROM it JOIN lang USING (conv_id) WHERE it.turn > lang.choice_turn AND lang.language IS NOT NULL)
SELECT language, intent, count(*) AS turns, count(*) / sum(count(*)) OVER (PARTITION BY language) AS share,
  sum(count(*) FILTER (WHERE intent = 'unknown')) OVER (PARTITION BY language) / sum(count(*)) OVER (PARTITION BY language) AS unresolved_rate
FROM j GROUP BY 1, 2
