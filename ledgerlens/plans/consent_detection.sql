WITH {user_turns},
u AS (SELECT conv_id, turn, text, regexp_extract_all(lower(trim(text)), '[a-zA-Z0-9_ऀ-ൿ]+') AS w FROM user_turns)
SELECT conv_id, turn, text,
  CASE WHEN len(list_intersect(w, ['no', 'n', 'nahi', 'nope', 'never', 'disagree', 'reject', 'cancel', 'naahi', 'kaadu', 'illai', 'illa',
         'alla', 'नहीं', 'नही', 'ना', 'नाही', 'असहमत', 'अस्वीकार', 'मत', 'না', 'కాదు', 'இல்லை', 'ના', 'ಇಲ್ಲ', 'അല്ല', 'ਨਹੀਂ', 'ନା'])) > 0 THEN false
       WHEN len(list_intersect(w, ['yes', 'y', 'haan', 'ha', 'ok', 'okay', 'sure', 'agree', 'yep', 'yeah', 'done', 'theek', 'manzoor',
         'sahmat', 'hoy', 'avunu', 'aam', 'houdu', 'athe', 'हाँ', 'हां', 'हाँजी', 'हाजी', 'सहमत', 'सहमति', 'मंजूर', 'स्वीकार', 'ठीक',
         'बिल्कुल', 'हांजी', 'होय', 'হ্যাঁ', 'అవును', 'ஆம்', 'હા', 'ಹೌದು', 'അതെ', 'ਹਾਂ', 'ହଁ'])) > 0 THEN true END AS consent
FROM u
