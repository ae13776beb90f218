"""Route borrower messages to the assistant: resolve the language, classify the intent and select a reply."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thinfile.functions.buckets import case_when, lookup
from thinfile.functions.text import contains_any

ENGLISH = "en"

# Supported languages, and fallbacks from unsupported languages to a related supported one.
LANGUAGE_NAMES = {
    "hi": "Hindi",
    "mr": "Marathi",
    "te": "Telugu",
    "en": "English",
    "kn": "Kannada",
    "ta": "Tamil",
    "gu": "Gujarati",
    "or": "Odia",
}
LANGUAGE_FALLBACKS = {"bn": "hi", "pa": "hi", "ur": "hi"}


@dataclass(frozen=True)
class IntentRule:
    """Assigns `intent` to messages containing any of the `keywords`, unless a sub-rule in `narrower` also matches."""

    intent: str
    keywords: tuple[str, ...]
    narrower: tuple["IntentRule", ...] = ()


# Keywords must be lowercase. At each level, the first matching rule wins.
INTENT_RULES = (
    IntentRule(
        "score_check",
        ("score", "credit", "rating", "cibil"),
        (
            IntentRule(
                "score_explanation", ("why", "low", "reason", "less", "improve")
            ),
            IntentRule("score_improvement", ("increase", "better", "raise")),
        ),
    ),
    IntentRule(
        "literacy_general",
        ("learn", "teach", "explain", "what is", "tell me about"),
        (
            IntentRule("literacy_loans", ("loan", "emi", "borrow")),
            IntentRule("literacy_savings", ("save", "saving", "budget")),
            IntentRule("literacy_upi", ("upi", "digital", "online")),
            IntentRule("literacy_interest", ("interest", "rate")),
        ),
    ),
    IntentRule("help", ("help", "what can", "menu", "options")),
    IntentRule("profile_update", ("profile", "income", "change", "update")),
)
UNKNOWN_INTENT = "unknown"
LESSON_INTENT_PREFIX = "literacy_"

NO_INPUT = "no_input"
LESSON = "lesson"
FALLBACK = "fallback"
TOPIC_PLACEHOLDER = "{topic}"
REPLIES = {
    "score_check": "Your score and its five parts are on your profile page.",
    "score_explanation": "Late bills, uneven income and few lessons pull a score down.",
    "score_improvement": "Pay bills on time, save every month and finish lessons to raise your score.",
    LESSON: "We have a lesson for you (topic: {topic}). Passing its quiz counts towards your score.",
    "help": "You can ask about your score, how to raise it, or for a lesson.",
    FALLBACK: "Sorry, that was not clear. Please ask about your score or a lesson.",
    NO_INPUT: "Your message was empty. Please try again.",
}


def deduplicate_messages(utterances: DataFrame) -> DataFrame:
    """Deduplicate messages by `utterance_id`. Rows with the same ID are redeliveries of one message."""
    return utterances.dropDuplicates(["utterance_id"])


def english_text() -> Column:
    """Return a message's English translation, falling back to the original text."""
    return F.coalesce("english_text", "text")


def resolve_language(code: Column) -> Column:
    """Map a language code to a supported language, defaulting to English if it has no fallback."""
    return F.when(code.isin(*LANGUAGE_NAMES), code).otherwise(
        lookup(code, LANGUAGE_FALLBACKS, ENGLISH)
    )


def _match_intent(text: Column, rules: Sequence[IntentRule], default: str) -> Column:
    cases = (
        (
            contains_any(text, rule.keywords),
            _match_intent(text, rule.narrower, rule.intent),
        )
        for rule in rules
    )
    return case_when(cases, default)


def with_intent(
    utterances: DataFrame, rules: Sequence[IntentRule] = INTENT_RULES
) -> DataFrame:
    """Add `intent` using case-insensitive substring matching, so the keyword "low" also matches "slow"."""
    lowercased = utterances.withColumn("lowered", F.lower(english_text()))
    return lowercased.withColumn(
        "intent", _match_intent(F.col("lowered"), rules, UNKNOWN_INTENT)
    ).drop("lowered")


def classify_intent(
    utterances: DataFrame, rules: Sequence[IntentRule] = INTENT_RULES
) -> DataFrame:
    """Return each message's intent. Deduplicates after classification to avoid shuffling the text."""
    return with_intent(utterances, rules).select("utterance_id", "intent").distinct()


def get_lesson_requests(utterances: DataFrame) -> DataFrame:
    """Return the distinct messages that request a lesson, with their English text as `text`."""
    requests = with_intent(utterances).filter(
        F.col("intent").startswith(LESSON_INTENT_PREFIX)
    )
    return requests.select("utterance_id", english_text().alias("text")).distinct()


def with_routing(
    utterances: DataFrame, rules: Sequence[IntentRule] = INTENT_RULES
) -> DataFrame:
    """Add `user_language` and `intent`. Messages with null or empty text get English and an empty intent."""
    has_text = F.col("text") != ""
    return with_intent(utterances, rules).withColumns(
        {
            "user_language": F.when(
                has_text, resolve_language(F.col("language_code"))
            ).otherwise(ENGLISH),
            "intent": F.when(has_text, F.col("intent")).otherwise(""),
        }
    )


def with_reply(routed_df: DataFrame, replies: Mapping[str, str] = REPLIES) -> DataFrame:
    """Add `reply_kind`, `topic` and the English `reply`. An intent without a reply gets the fallback."""
    intent = F.col("intent")
    is_lesson = intent.startswith(LESSON_INTENT_PREFIX)
    cases = [
        (intent == "", NO_INPUT),
        (is_lesson, LESSON),
        (intent.isin(*replies), intent),
    ]
    topic = F.when(is_lesson, F.substr(intent, F.lit(len(LESSON_INTENT_PREFIX) + 1)))
    reply = F.replace(
        lookup(F.col("reply_kind"), replies),
        F.lit(TOPIC_PLACEHOLDER),
        F.coalesce("topic", F.lit("")),
    )
    return routed_df.withColumns(
        {"reply_kind": case_when(cases, FALLBACK), "topic": topic}
    ).withColumn("reply", reply)


def route_utterances(
    utterances: DataFrame,
    rules: Sequence[IntentRule] = INTENT_RULES,
    replies: Mapping[str, str] = REPLIES,
) -> DataFrame:
    """Return each message's language, intent and reply. Deduplication shuffles only the routing columns."""
    routed_df = (
        with_routing(utterances, rules)
        .select("utterance_id", "user_language", "intent")
        .distinct()
    )
    language_name = lookup(F.col("user_language"), LANGUAGE_NAMES).alias(
        "language_name"
    )
    return with_reply(
        routed_df.select("utterance_id", "user_language", language_name, "intent"),
        replies,
    )
