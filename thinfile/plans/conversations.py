"""Generate personalized or localized replies for a batch of assistant messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thinfile.functions.buckets import case_when, lookup
from thinfile.functions.scores import score_band, weakest_component
from thinfile.models.language import LanguageDetector
from thinfile.operators import assistant, translation, tutoring
from thinfile.operators.frames import look_up
from thinfile.session import checkpoint

# Advice text, keyed by the borrower's weakest score component.
COMPONENT_ADVICE = {
    "payment_discipline": "Pay each bill by its due date.",
    "financial_stability": "Keep a little of every month's income.",
    "asset_verification": "Link your IDs and declare any property.",
    "digital_trust": "Use the app regularly, from your own phone.",
    "financial_awareness": "Finish a few lessons and their quizzes.",
}


def localize_replies(utterances: DataFrame) -> DataFrame:
    """Route each message and reply in the sender's language, detecting the language of untagged messages."""
    columns = ("utterance_id", "text", "language_code", "english_text")
    messages = checkpoint(assistant.deduplicate_messages(utterances).select(*columns))
    tagged_messages = LanguageDetector.fit(messages).fill_missing_tags(messages)
    return translation.build_localized_replies(
        tagged_messages, translation.build_translation_memory(messages)
    )


def answer_messages(
    utterances: DataFrame,
    scores: DataFrame,
    chunks: DataFrame,
    dimension: int = tutoring.EMBEDDING_DIMENSION,
) -> DataFrame:
    """Return one row per message with its `reply` and the reply's `source`.

    The source is `score` for questions answered from the sender's score, and `lesson` for those answered from the top
    passage. Score questions from guests or unscored senders, lesson requests without a hit and all other messages get
    the `standard` reply.
    """
    intent = F.col("intent")
    routed_messages = assistant.with_routing(utterances)
    routing_decisions = checkpoint(
        routed_messages.select(
            "utterance_id", "user_id", "user_language", "intent"
        ).distinct()
    )

    is_score_request = intent.startswith("score_") & F.col("user_id").isNotNull()
    score_summaries = scores.select(
        "user_id", "credit_score", score_band(), weakest_component()
    )
    with_scores = look_up(
        routing_decisions.filter(is_score_request), score_summaries, "user_id"
    )

    lesson_requests = routed_messages.filter(
        intent.startswith(assistant.LESSON_INTENT_PREFIX)
    )
    lesson_answers = tutoring.build_extractive_answers(
        lesson_requests, chunks, dimension=dimension
    )
    lesson_answers = lesson_answers.select(
        "utterance_id", F.get("chunk_ids", 0).alias("chunk_id"), "answer"
    )
    with_lessons = routing_decisions.filter(~is_score_request).join(
        lesson_answers, "utterance_id", "left"
    )

    weakest = F.col("weakest_component")
    score_reply = F.concat_ws(
        " ",
        F.format_string("Your credit score is %d (%s).", "credit_score", "score_band"),
        F.when(
            intent != "score_check",
            F.format_string("Its weakest part is %s.", F.translate(weakest, "_", " ")),
        ),
        F.when(intent != "score_check", lookup(weakest, COMPONENT_ADVICE)),
    )
    has_score = F.col("credit_score").isNotNull()
    has_lesson = F.col("chunk_id").isNotNull()
    return assistant.with_reply(
        with_scores.unionByName(with_lessons, allowMissingColumns=True)
    ).select(
        *routing_decisions.columns,
        case_when([(has_score, "score"), (has_lesson, "lesson")], "standard").alias(
            "source"
        ),
        *score_summaries.columns[1:],
        "chunk_id",
        case_when(
            [(has_score, score_reply), (has_lesson, F.col("answer"))], F.col("reply")
        ).alias("reply"),
    )
