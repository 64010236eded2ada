"""Jobs over the assistant's chat turns: intents, extracted values,
language choice, intent mix, guardrail audit and loan-slot filling.

Per-message readings are JVM expressions over each user turn. What depends on
the order of turns is found without collecting a conversation: the language
choice by grouped minima over (turn, time), loan applications in one pass over
sorted readings.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerlens.functions import chat, requests
from ledgerlens.plans.portfolio import Portfolio, assistant_loan_offer
from ledgerlens.sources.tables import Inputs

# Bureau scores below this rule out a loan.
LEAST_BUREAU_SCORE = 600
# Language codes of the choices offered in the first turn.
LANGUAGE_CHOICES = {"1": "en", "2": "hi", "3": "ta", "4": "mr", "5": "bn"}


def user_turns(chats: DataFrame) -> DataFrame:
    """User rows with text; exact repeated rows once."""
    return chats.where((F.col("role") == "user") & F.col("text").isNotNull()).distinct()


def utterance_intents_from(chats: DataFrame) -> DataFrame:
    u = user_turns(chats)
    return u.select("conv_id", "turn", "text", "customer_id",
                    chat.assistant_intent(F.col("text")).alias("intent"))


def utterance_intents(spark: SparkSession, base: str) -> DataFrame:
    """One of nine assistant intents per user message."""
    return utterance_intents_from(Inputs(spark, base).chats).drop("customer_id")


def tenure_extraction(spark: SparkSession, base: str) -> DataFrame:
    """Loan tenure in years (0-30) read from each user message."""
    u = user_turns(Inputs(spark, base).chats)
    y = chat.tenure_years(F.col("text"))
    return u.select("conv_id", "turn", "text", y.alias("years"), y.isNotNull().alias("found"))


def consent_detection(spark: SparkSession, base: str) -> DataFrame:
    """Yes/no answer of each user message; no wins; null when neither."""
    u = user_turns(Inputs(spark, base).chats)
    return u.select("conv_id", "turn", "text", chat.consent(F.col("text")).alias("consent"))


def amount_extraction(spark: SparkSession, base: str) -> DataFrame:
    """Money amount typed in each user message, in rupees."""
    u = user_turns(Inputs(spark, base).chats)
    a = requests.amount(F.col("text"))
    return u.select("conv_id", "turn", "text", a.alias("amount"), a.isNotNull().alias("found"))


def loan_purpose_extraction(spark: SparkSession, base: str) -> DataFrame:
    """What a loan is for, and whether the message speaks of a loan or only implies one."""
    u = user_turns(Inputs(spark, base).chats)
    purpose = requests.purpose(F.col("text"))
    source = F.when(purpose.isNotNull(), F.when(requests.mentions(F.col("text"), "loan"), "stated").otherwise("implied"))
    return u.select("conv_id", "turn", "text", purpose.alias("purpose"), source.alias("source"))


def quote_request_detection(spark: SparkSession, base: str) -> DataFrame:
    """Whether each user message asks what a loan would cost."""
    u = user_turns(Inputs(spark, base).chats)
    return u.select("conv_id", "turn", "text", requests.asks_quote(F.col("text")).alias("quote_request"))


def service_intents(spark: SparkSession, base: str) -> DataFrame:
    """Banking service each user message is about (null when none)."""
    u = user_turns(Inputs(spark, base).chats)
    return u.select("conv_id", "turn", "text", requests.service(F.col("text")).alias("service_intent"))


def keyword_intent_scores(spark: SparkSession, base: str) -> DataFrame:
    """Keyword points of each message for every service, and the services'
    confidences (softmax of the points). All services of a message are scored
    in its own row, so nothing is shuffled for it."""
    u = user_turns(Inputs(spark, base).chats)
    total = F.aggregate("points", F.lit(0.0), lambda a, p: a + F.exp(p["points"]))
    scored = u.select("conv_id", "turn", "text", requests.service_points(F.col("text")).alias("points"))
    return (scored.select("conv_id", "turn", "text", total.alias("total"), F.explode("points").alias("p"))
            .select("conv_id", "turn", "text", F.col("p.service").alias("intent"), F.col("p.points").alias("keyword_score"), (F.exp("p.points") / F.col("total")).alias("confidence")))


# ---------------------------------------------------------------- language

def language_choice(chats: DataFrame) -> DataFrame:
    """Per conversation: chosen language, attempts and the choosing turn.

    The choice is the earliest (turn, sent_at, text) among valid choices,
    one grouped minimum; attempts count user rows up to it, a second
    grouped count. Both aggregate partially before their shuffle.
    """
    u = chats.where(F.col("role") == "user").distinct()
    key = F.struct(F.col("turn"), F.col("sent_at"), F.col("text"))
    valid = F.trim(F.col("text")).isin(*LANGUAGE_CHOICES)
    first = (u.where(valid).groupBy("conv_id")
             .agg(F.min(key).alias("_c")))
    langs = F.create_map(*[F.lit(x) for kv in LANGUAGE_CHOICES.items() for x in kv])
    j = u.join(first, "conv_id", "left")
    upto = F.col("_c").isNull() | (key <= F.col("_c"))
    g = j.groupBy("conv_id").agg(F.count_if(upto).alias("attempts"), F.first("_c").alias("_c"))
    return g.select("conv_id", langs[F.trim(F.col("_c.text"))].alias("language"), "attempts",
                    F.col("_c.turn").alias("choice_turn"))


def conversation_language(spark: SparkSession, base: str) -> DataFrame:
    """Language each conversation settles on and the tries it took."""
    return language_choice(Inputs(spark, base).chats).drop("choice_turn")


def intent_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Intent mix and unresolved rate per chosen language."""
    inp = Inputs(spark, base)
    lang = language_choice(inp.chats).where(F.col("language").isNotNull())
    ui = utterance_intents_from(inp.chats)
    j = ui.join(lang, "conv_id").where(F.col("turn") > F.col("choice_turn"))
    per = j.groupBy("language", "intent").agg(F.count(F.lit(1)).alias("turns"))
    tot = j.groupBy("language").agg(F.count(F.lit(1)).alias("_t"),
                                    F.count_if(F.col("intent") == "unknown").alias("_u"))
    return per.join(tot, "language").select(
        "language", "intent", "turns", (F.col("turns") / F.col("_t")).alias("share"),
        (F.col("_u") / F.col("_t")).alias("unresolved_rate"))


def guardrail_audit(spark: SparkSession, base: str) -> DataFrame:
    """Loan requests, offers and violations (offers under high stress).

    Anonymous turns (no customer id) never join; they are kept out of the
    join, so their null key cannot pile up in one partition, and counted as
    'unknown'.
    """
    p = Portfolio(spark, base)
    loans = utterance_intents_from(p.inp.chats).where(F.col("intent") == "loan")
    offer = assistant_loan_offer(spark, base).select("customer_id", "suppressed")
    known = (loans.where(F.col("customer_id").isNotNull())
             .join(p.stress.select("customer_id", "stress_level"), "customer_id", "left")
             .join(offer, "customer_id", "left")
             .select("stress_level", "suppressed"))
    anonymous = loans.where(F.col("customer_id").isNull()).select(
        F.lit(None).cast("string").alias("stress_level"), F.lit(None).cast("boolean").alias("suppressed"))
    j = known.unionByName(anonymous)
    level = F.coalesce(F.col("stress_level"), F.lit("unknown"))
    offered = F.coalesce(~F.col("suppressed"), F.lit(False))
    return j.groupBy(level.alias("stress_level")).agg(
        F.count(F.lit(1)).alias("loan_requests"),
        F.count_if(offered).alias("offers"),
        F.count_if(offered & (level == "high")).alias("violations"))


def chat_loan_decisions(spark: SparkSession, base: str) -> DataFrame:
    """Every loan application completed in chat, with its terms, the bank's
    decision and the reason. A weak bureau score or high stress declines it;
    applications of anonymous or unknown customers go to a person."""
    p = Portfolio(spark, base)
    done = fill_slots(turn_readings(p.inp.chats)).where("state = 'complete'")
    who = p.inp.chats.where("customer_id is not null").groupBy("conv_id").agg(F.min("customer_id").alias("customer_id"))
    known = p.inp.customers_distinct.select("customer_id", "bureau_score_proxy").join(p.stress.select("customer_id", "stress_level"), "customer_id")
    j = done.join(who, "conv_id", "left").join(known, "customer_id", "left")
    reason = (F.when(F.col("stress_level").isNull(), "unknown_customer").when(F.col("stress_level") == "high", "high_stress")
              .when(F.col("bureau_score_proxy").isNull(), "no_bureau_score").when(F.col("bureau_score_proxy") < LEAST_BUREAU_SCORE, "bureau_score").otherwise("eligible"))
    decision = F.when(reason == "eligible", "approve").when(reason.isin("unknown_customer", "no_bureau_score"), "review").otherwise("decline")
    return j.select("conv_id", "application", "customer_id", "income", "purpose", "amount", "bureau_score_proxy", "stress_level", decision.alias("decision"), reason.alias("reason"))


# ------------------------------------------------------------ loan slots

#: The slots of a loan application in the order they are asked for, and the
#: reading that fills each.
SLOTS = {"income": "amount", "purpose": "purpose", "amount": "amount", "consent": "consent"}
READINGS = "conv_id long, turn int, sent_at timestamp, loan boolean, aside boolean, amount double, purpose string, consent boolean, text_key long"
APPLICATIONS = "conv_id long, application int, income double, purpose string, amount double, consent boolean, retries long, interruptions long, state string"


def turn_readings(chats: DataFrame) -> DataFrame:
    """What each user message says that matters for a loan application. An
    ``aside`` asks about another service or what a loan would cost."""
    text = F.col("text")
    aside = F.coalesce(requests.service(text) != "new_loan", F.lit(False)) | requests.asks_quote(text)
    return (chats.where((F.col("role") == "user") & text.isNotNull())
            .select("conv_id", "turn", "sent_at", requests.mentions(text, "loan", "borrow").alias("loan"), aside.alias("aside"),
                    requests.amount(text).alias("amount"), requests.purpose(text).alias("purpose"), chat.consent(text).alias("consent"), F.xxhash64(text).alias("text_key")))


def follow_applications(turns: Iterable[dict]) -> Iterator[dict]:
    """The loan applications in ``turns``, which are in order and may belong to
    several conversations, one after the other."""
    now, last, number = None, None, 0
    for turn in turns:
        key = turn["conv_id"], turn["turn"], turn["sent_at"], turn["text_key"]
        if key == last:
            continue  # the same message again
        if last is None or key[0] != last[0]:
            if now:
                yield now
            now, number = None, 0
        last = key
        if now is None:
            if turn["loan"] and not turn["aside"]:
                number += 1
                now = {"conv_id": key[0], "application": number, **dict.fromkeys(SLOTS), "purpose": turn["purpose"], "retries": 0, "interruptions": 0, "state": "open"}
            continue
        slot = next(s for s in SLOTS if now[s] is None)
        if turn["aside"]:
            now["interruptions"] += 1
        elif turn[SLOTS[slot]] is None:
            now["retries"] += 1
        else:
            now[slot] = turn[SLOTS[slot]]
            if slot == "consent":
                yield {**now, "state": "complete" if now[slot] else "declined"}
                now = None
    if now:
        yield now


def fill_slots(readings: DataFrame) -> DataFrame:
    """One row per loan application: the slots, how often the customer had to be
    asked again (retries), how many messages were about something else
    (interruptions), and its state: open, complete or declined.

    An application begins with a message that asks for a loan; a purpose named
    there counts. Each slot takes the next message that fits, asides left out.
    Once consent is given or refused, another request begins the next
    application of the conversation.

    Conversations are sorted and read in one pass that remembers the present
    application only, so a very long one takes no more memory than a short one.
    """
    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = follow_applications(turn for batch in batches for turn in batch.to_pylist())
        while part := list(islice(found, 10_000)):
            yield pa.RecordBatch.from_pylist(part, schema)

    schema = to_arrow_schema(T.StructType.fromDDL(APPLICATIONS))
    order = ["conv_id", "turn", "sent_at", "text_key"]
    return readings.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(follow, APPLICATIONS)


def conversation_slot_filling(spark: SparkSession, base: str) -> DataFrame:
    """Every loan application of every conversation, with its slots."""
    return fill_slots(turn_readings(Inputs(spark, base).chats))
