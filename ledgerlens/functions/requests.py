"""Column expressions that read what a bank customer asks for in a chat.

A message is reduced to the concepts it mentions. Each concept has words in
English, Hindi in Latin letters, and ten Indian scripts; a word matches if it
begins with one of them, so endings do not matter ("=" at its end asks for the
whole word). Services, loan purposes and quote requests are combinations of
concepts, so a new language needs new words and no new rules.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LETTER = r"[\p{L}\p{M}\p{N}]"
#: First code point of the digits of Devanagari, Bengali, Gurmukhi, Gujarati, Odia, Tamil, Telugu, Kannada and Malayalam.
DIGIT_ZEROS = (0x966, 0x9E6, 0xA66, 0xAE6, 0xB66, 0xBE6, 0xC66, 0xCE6, 0xD66)

CONCEPTS = {
    "loan": "loan lend udhaar karz लोन ऋण कर्ज उधार लोण ঋণ লোন கடன் లోన్ రుణ લોન ಸಾಲ വായ്പ ਕਰਜ਼ ଋଣ",
    "borrow": "borrow",
    "card": "card कार्ड কার্ড கார்டு కార్డు કાર્ડ ಕಾರ್ಡ് കാർഡ് ਕਾਰਡ କାର୍ଡ debit=",
    "stop": "block freeze lost lose stolen missing gum= kho= chori ब्लॉक बंद खो चोरी हरवल ব্লক হারি தொலை முடக்கு బ్లాక్ పోయింది બ્લોક ખોવા ಬ್ಲಾಕ್ ಕಳೆದು ബ്ലോക്ക് ਬਲਾਕ ବ୍ଲକ",
    "pin": "pin= पिन পিন பின் పిన్ પિન ಪಿನ್ പിൻ ਪਿੰਨ ପିନ୍ passcode",
    "kyc": "kyc केवाईसी केवायसी কেওয়াইসি கேஒய்சி కేవైసీ કેવાયસી ಕೆವೈಸಿ കെവൈസി ਕੇਵਾਈਸੀ କେୱାଇସି",
    "renew": "updat renew submit upload badal अपडेट अद्यतन बदल আপডেট புதுப்பி అప్‌డేట్ અપડેટ ನವೀಕರ പുതുക്ക ਅੱਪਡੇਟ ଅପଡେଟ",
    "balance": "balance bakaya saving बैलेंस बैलन्स शिल्लक बकाया ব্যালেন্স இருப்பு బ్యాలెన్స్ બેલેન્સ ಬ್ಯಾಲೆನ್ಸ್ ബാലൻസ് ਬਕਾਇਆ ବାଲାନ୍ସ",
    "statement": "statement passbook transaction history लेनदेन स्टेटमेंट विवरण পাসবুক লেনদেন அறிக்கை பரிவர்த்தனை లావాదేవీ સ્ટેટમેન્ટ વ્યવહાર ವಹಿವಾಟು ഇടപാട് ਲੈਣ-ਦੇਣ କାରବାର",
    "score": "cibil bureau score सिबिल स्कोर সিবিল স্কোর சிபில் ஸ்கோர் సిబిల్ స్కోర్ સિબિલ સ્કોર ಸಿಬಿಲ್ ಸ್ಕೋರ್ സിബിൽ ਸਿਬਿਲ ସିବିଲ",
    "branch": "branch ifsc शाखा ব্রাঞ্চ শাখা கிளை బ్రాంచ్ શાખા ಶಾಖೆ ശാഖ ਸ਼ਾਖਾ ଶାଖା",
    "rate": "interest byaj rate= rates= ब्याज व्याज দর= সুদ வட்டி వడ్డీ વ્યાજ ಬಡ್ಡಿ പലിശ ਵਿਆਜ ସୁଧ",
    "help": "helpline support= customer-care care= contact complain मदद हेल्पलाइन सहायता সাহায্য உதவி సహాయం મદદ ಸಹಾಯ സഹായ ਮਦਦ ସାହାଯ୍ୟ",
    "own": "existing current my= mera= meri= mere= running outstanding मेरा मेरी मेरे माझ আমার என் నా= મારી મારું ನನ್ನ എന്റെ ਮੇਰਾ ମୋର",
    "instalment": "emi= emis= instalment installment kist किस्त ईएमआई हप्ता কিস্তি தவணை వాయిదా હપ્તો હપ્તા ಕಂತು തവണ ਕਿਸ਼ਤ କିସ୍ତି",
    "when": "when next= due= kab= कब कधी কবে எப்போது ఎప్పుడు ક્યારે ಯಾವಾಗ എപ്പോൾ ਕਦੋਂ କେବେ",
    "reckon": "calculat quote estimat work-out हिसाब गणना হিসাব கணக்கிடு లెక్క ગણતરી ಲೆಕ್ಕ കണക്കാ ਹਿਸਾਬ ହିସାବ",
    "repay": "repay pay-back monthly-payment चुका परतफेड পরিশোধ திருப்பி చెల్లిం ચૂકવ ಮರುಪಾವತಿ തിരിച്ചട ਮੋੜ ପରିଶୋଧ",
    "business": "business shop= startup factory dukaan dukan karobar vyapar व्यापार दुकान व्यवसाय धंधा ব্যবসা দোকান தொழில் கடை వ్యాపార ధંધો ધંધા વ્યવસાય ವ್ಯಾಪಾರ ബിസിനസ് ਕਾਰੋਬਾਰ ବ୍ୟବସାୟ",
    "education": "educat stud college school= university tuition padhai पढ़ाई पढाई शिक्षा शिक्षण পড়া শিক্ষা கல்வி படிப்பு చదువు విద్య અભ્યાસ ભણતર ಶಿಕ್ಷಣ വിദ്യാഭ്യാസ ਪੜ੍ਹਾਈ ଶିକ୍ଷା",
    "auto": "car= cars= bike scooter vehicle truck= gaadi gadi कार= गाड़ी गाडी बाइक वाहन গাড়ি বাইক வாகன கார்= బండి వాహన ગાડી વાહન ವಾಹನ വാഹന കാർ= ਗੱਡੀ ଗାଡ଼ି",
    "home": "home= house flat= apartment renovat ghar makaan घर मकान বাড়ি வீடு வீட்டு ఇల్లు ఇంటి ઘર મકાન ಮನೆ വീട് ਘਰ ଘର",
    "personal": "personal wedding marriage shaadi shadi medical hospital emergency travel daughter= son= famil निजी शादी लग्न विवाह इलाज अस्पताल বিয়ে চিকিৎসা திருமண மருத்துவ పెళ్లి వైద్య લગ્ન સારવાર ಮದುವೆ ಚಿಕಿತ್ಸೆ വിവാഹ ചികിത്സ ਵਿਆਹ ଵିବାହ ବାହାଘର",
}

#: Service -> concepts that it needs, and those that speak for it besides.
SERVICES = {
    "kyc_update": (("kyc", "renew"), ()),
    "kyc_status": (("kyc",), ("own",)),
    "card_block": (("card", "stop"), ()),
    "pin_change": (("pin",), ("card", "renew")),
    "balance": (("balance",), ("own",)),
    "statement": (("statement",), ()),
    "credit_score": (("score",), ("own",)),
    "branch_info": (("branch",), ()),
    "loan_rates": (("rate",), ("loan",)),
    "own_loan": (("instalment",), ("own", "when", "loan")),
    "new_loan": (("loan",), ("borrow",)),
    "helpline": (("help",), ()),
}
PURPOSES = ("education", "business", "auto", "home", "personal")

ONES = {w: n for n, words in enumerate(("one ek एक", "two do दो", "three teen तीन", "four char चार", "five paanch panch पांच पाँच", "six chhe छह", "seven saat सात", "eight aath आठ", "nine nau नौ"), 1) for w in words.split()}
TENS = {"ten": 10, "das": 10, "दस": 10, "fifteen": 15, "twenty": 20, "bees": 20, "बीस": 20, "thirty": 30, "forty": 40, "fifty": 50, "pachas": 50, "पचास": 50, "sixty": 60, "seventy": 70, "eighty": 80, "ninety": 90}
SCALES = {w: n for n, words in (
    (100, "hundred sau सौ"), (1_000, "thousand k hazaar hazar हज़ार हजार হাজার ஆயிரம் వేలు వేల હજાર ಸಾವಿರ ആയിരം ਹਜ਼ਾਰ ହଜାର"),
    (100_000, "lakhs lakh lacs lac लाख লাখ லட்சம் లక్షలు లక్షల લાખ ಲಕ್ಷ ലക്ഷം ਲੱਖ ଲକ୍ଷ"), (1_000_000, "million"),
    (10_000_000, "crores crore cr करोड़ कोटी কোটি கோடி కోట్లు કરોડ ಕೋಟಿ കോടി ਕਰੋੜ କୋଟି")) for w in words.split()}
NUMBER = r"\d[\d,]*(?:\.\d+)?"
CURRENCY = r"(?:₹|\brs\b\.?|\binr\b|\brupees?\b|रुपये|रु\.?)"


def plain(text: Column) -> Column:
    """Lower case, with the digits of all scripts as 0-9."""
    digits = "".join(chr(zero + d) for zero in DIGIT_ZEROS for d in range(10))
    return F.translate(F.lower(F.trim(text)), digits, "0123456789" * len(DIGIT_ZEROS))


def pattern(*concepts: str) -> str:
    words = [w for c in concepts for w in CONCEPTS[c].split()]
    return rf"(?<!{LETTER})(?:" + "|".join(w[:-1] + rf"(?!{LETTER})" if w.endswith("=") else w.replace("-", "[ -]?") for w in words) + ")"


def mentions(text: Column, *concepts: str) -> Column:
    """Whether any of the concepts is mentioned."""
    return plain(text).rlike(pattern(*concepts))


def service_points(text: Column) -> Column:
    """For every service, a point for each of its concepts that is mentioned,
    and one more for each it needs if all of those are there."""
    def points(needs: tuple, others: tuple) -> Column:
        there = lambda names: sum((mentions(text, c).cast("double") for c in names), F.lit(0.0))
        return there(needs) + there(others) + F.when(there(needs) == len(needs), float(len(needs))).otherwise(0.0)

    return F.array(*(F.struct(F.lit(name).alias("service"), points(*concepts).alias("points")) for name, concepts in SERVICES.items()))


def service(text: Column) -> Column:
    """The service whose needs are all mentioned and that has most other
    concepts in the message; the one listed first among equals."""
    found = []
    for k, (name, (needs, others)) in enumerate(SERVICES.items()):
        complete = mentions(text, needs[0])
        for c in needs[1:]:
            complete = complete & mentions(text, c)
        weight = sum((mentions(text, c).cast("int") for c in others), F.lit(2 * len(needs)))
        found.append(F.when(complete, F.struct(weight.alias("weight"), F.lit(-k).alias("order"), F.lit(name).alias("name"))))
    return F.greatest(*found)["name"]


def purpose(text: Column) -> Column:
    """What the money is for: education, business, auto, home or personal."""
    return F.coalesce(*(F.when(mentions(text, p), p) for p in PURPOSES))


def amount(text: Column) -> Column:
    """The first amount of money: a number with a scale ("5 lakh", "45k", "fifty
    thousand"), else one with a currency, else a number of three or more digits
    that counts nothing else. "5 kids" and "3 years" are no amounts."""
    t = plain(text)
    longest = lambda words: "|".join(sorted(words, key=len, reverse=True))
    values = F.create_map(*(F.lit(x) for w, n in {**ONES, **TENS, **SCALES}.items() for x in (w, float(n))))
    number = lambda s: F.regexp_replace(s, ",", "").try_cast("double")
    part = lambda rule, k: F.nullif(F.regexp_extract(t, rule, k), F.lit(""))
    scaled = rf"(?<![\d.,])({NUMBER})\s*({longest(SCALES)})(?!{LETTER})"
    spoken = rf"(?<!{LETTER})(?:({longest(TENS)})[ -]?)?({longest(ONES)})?\s*(?<!{LETTER})({longest(SCALES)})(?!{LETTER})"
    words = F.coalesce(values[part(spoken, 1)], F.lit(0.0)) + F.coalesce(values[part(spoken, 2)], F.lit(0.0))
    priced = rf"{CURRENCY}\s*({NUMBER})"
    priced_after = rf"({NUMBER})\s*(?:{CURRENCY}|/-)"
    bare = rf"(?<![\p{{L}}\p{{M}}\d.,])(\d{{3,}}|\d{{1,3}}(?:,\d{{2,3}})+)(?:\.\d+)?(?![\d.,]*\d|\s*(?:%|{LETTER}*(?:year|yr|month|day|kid|people|साल|वर्ष|महीन)))"
    return F.coalesce(number(part(scaled, 1)) * values[part(scaled, 2)], F.when(words > 0, words * values[part(spoken, 3)]),
                      number(part(priced, 1)), number(part(priced_after, 1)), number(part(bare, 1)))


def asks_quote(text: Column) -> Column:
    """Whether the message asks what a loan would cost: instalments or
    repayment of a stated loan or amount, or an explicit calculation. Asking
    when the next instalment of one's own loan is due is no such request."""
    cost = mentions(text, "instalment", "repay")
    stated = mentions(text, "loan") | amount(text).isNotNull()
    return F.coalesce((cost & stated & ~mentions(text, "when")) | (mentions(text, "reckon") & (cost | stated | mentions(text, "rate"))), F.lit(False))
