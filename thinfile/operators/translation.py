"""Translate messages using a translation memory, and localize replies using a phrasebook."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thinfile.functions.buckets import case_when
from thinfile.functions.text import has_letter, words
from thinfile.operators.assistant import (
    ENGLISH,
    REPLIES,
    TOPIC_PLACEHOLDER,
    with_reply,
    with_routing,
)
from thinfile.operators.frames import look_up
from thinfile.operators.phrasebook import LOCALIZED_REPLIES, LOCALIZED_TOPICS
from thinfile.session import create_small_df

UNTRANSLATED = "untranslated"


def _normalized_text() -> Column:
    """Normalize message text so that lookups ignore case, punctuation and whitespace."""
    return F.array_join(words(F.col("text")), " ")


def build_translation_memory(messages: DataFrame) -> DataFrame:
    """Map each previously translated normalized text (`wording`) to its most frequent translation (`remembered`)."""
    return (
        messages.filter(F.col("english_text").isNotNull() & has_letter(F.col("text")))
        .groupBy(_normalized_text().alias("wording"), "english_text")
        .count()
        .groupBy("wording")
        .agg(
            F.min(F.struct(-F.col("count"), "english_text"))["english_text"].alias(
                "remembered"
            )
        )
    )


def with_english_text(messages: DataFrame, translation_memory: DataFrame) -> DataFrame:
    """Fill `english_text` from the first available source, and record that source in `translation_source`.

    In priority order, the sources are a `supplied` translation, an `original` that needs no translation, and the
    translation `memory`. Any other message is marked `untranslated`, and its `english_text` stays null.
    """
    text = F.col("text")
    language = F.col("language_code")
    is_non_english = has_letter(text) & ~language.eqNullSafe(ENGLISH)
    needs_translation = is_non_english & F.col("english_text").isNull()
    # Join only the messages that need translation, to avoid shuffling the rest.
    lookup_results = look_up(
        messages.filter(needs_translation).withColumn("wording", _normalized_text()),
        translation_memory,
        "wording",
    )
    sources = {
        "supplied": F.col("english_text"),
        "original": F.when(~is_non_english, F.coalesce(text, F.lit(""))),
        "memory": F.col("remembered"),
    }
    source = case_when(
        ((value.isNotNull(), name) for name, value in sources.items()), UNTRANSLATED
    )
    return (
        lookup_results.unionByName(
            messages.filter(~needs_translation), allowMissingColumns=True
        )
        .withColumns(
            {
                "translation_source": source,
                "english_text": F.coalesce(*sources.values()),
            }
        )
        .select(*messages.columns, "translation_source")
    )


def with_localized_reply(routed_df: DataFrame) -> DataFrame:
    """Add `local_reply`: the `reply` in the `user_language`, falling back to English if it is not in the phrasebook."""
    phrases = {
        (
            language,
            REPLIES[reply_type].replace(TOPIC_PLACEHOLDER, topic),
            reply.replace(TOPIC_PLACEHOLDER, local_topic),
        )
        for language, replies in LOCALIZED_REPLIES.items()
        for reply_type, reply in replies.items()
        for topic, local_topic in LOCALIZED_TOPICS[language].items()
    }
    schema = "user_language string, reply string, local_reply string"
    phrasebook = F.broadcast(
        create_small_df(routed_df.sparkSession, sorted(phrases), schema)
    )
    joined_df = routed_df.join(phrasebook, ["user_language", "reply"], "left")
    return joined_df.withColumn("local_reply", F.coalesce("local_reply", "reply"))


def build_localized_replies(
    messages: DataFrame, translation_memory: DataFrame
) -> DataFrame:
    """Return each message's English text (if available), its intent, and the English and localized replies."""
    return with_localized_reply(
        with_reply(with_routing(with_english_text(messages, translation_memory)))
    ).select(
        "utterance_id",
        "user_language",
        "english_text",
        "translation_source",
        "intent",
        "reply",
        "local_reply",
    )
