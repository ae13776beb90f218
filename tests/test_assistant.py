"""Test intent routing, language detection and replies. All messages here are synthetic test data."""

import random

import pytest

from tests.building import table, make_input_df
from tests.comparing import assert_same_rows, index_by_key, column
from thinfile.models import language
from thinfile.operators import assistant
from thinfile.operators.catalogue import lesson_chunks
from thinfile.operators.phrasebook import LOCALIZED_REPLIES, LOCALIZED_TOPICS
from thinfile.plans import conversations


def make_utterances_df(spark, **columns):
    return make_input_df(
        spark, "utterances", utterance_id=list(range(len(columns["text"]))), **columns
    )


def test_first_matching_rule_wins_and_keywords_match_substrings(spark):
    expected_intents = {
        "Show my SCORE": "score_check",
        "can I improve my credit": "score_explanation",
        "my rating loads slowly": "score_explanation",
        "raise my cibil": "score_improvement",
        "explain credit": "score_check",
        "teach me how to borrow and save": "literacy_loans",
        "what is online banking": "literacy_upi",
        "what  is this": "unknown",
        "what can you update": "help",
        "new income": "profile_update",
        None: "unknown",
    }
    classified_df = assistant.classify_intent(
        make_utterances_df(spark, text=list(expected_intents))
    )
    assert column(classified_df, "intent", order="utterance_id") == list(
        expected_intents.values()
    )


def test_accepts_custom_rules_and_replies(spark):
    rules = [assistant.IntentRule("greeting", ("hello",))]
    routed_df = assistant.route_utterances(
        make_utterances_df(spark, text=["Hello"]),
        rules,
        {**assistant.REPLIES, "greeting": "Hi"},
    )
    assert routed_df.first()["reply"] == "Hi"


def test_routing_assigns_language_intent_and_reply(spark):
    utterances_df = make_utterances_df(
        spark,
        text=["", " ", "ঋণ", "x"],
        english_text=["my score", None, "teach me about loans", "update"],
        language_code=["hi", "ta", "bn", "HI"],
    )
    routed_rows = [
        tuple(row)[1:]
        for row in sorted(assistant.route_utterances(utterances_df).collect())
    ]
    assert [row[:5] for row in routed_rows] == [
        ("en", "English", "", "no_input", None),
        ("ta", "Tamil", "unknown", "fallback", None),
        ("hi", "Hindi", "literacy_loans", "lesson", "loans"),
        ("en", "English", "profile_update", "fallback", None),
    ]
    assert "loans" in routed_rows[2][5]
    assert len(set(assistant.REPLIES.values())) == len(assistant.REPLIES)


def test_distinguishes_languages_sharing_a_script_despite_label_noise(spark):
    rng = random.Random(4)
    syllables = {
        "hi": "का कि मे नो सु",
        "mr": "कु के मा नि सो",
        "ur": "سر دی لی مو",
        "en": "an th re in",
    }
    vocabulary = {
        code: ["".join(rng.choices(parts.split(), k=3)) for _ in range(40)]
        for code, parts in syllables.items()
    }
    true_codes = rng.choices(list(syllables), weights=[8, 2, 1, 5], k=600)
    rows = [
        {
            "utterance_id": i,
            "text": " ".join(rng.choices(vocabulary[code], k=5)),
            "language_code": rng.choices([code, None, "en"], weights=[80, 17, 3])[0],
        }
        for i, code in enumerate(true_codes)
    ]
    non_alphabetic_rows = [
        {"utterance_id": -1, "text": "42 ?", "language_code": "xx"},
        {"utterance_id": -2},
    ]
    predictions = index_by_key(
        language.detect_language(
            table(spark, "utterances", rows + rows[:50] + non_alphabetic_rows)
        ),
        "utterance_id",
    )
    held_out_ids = [i for i in range(len(true_codes)) if predictions[i]["held_out"]]
    assert len(held_out_ids) == pytest.approx(120, abs=30)
    assert sum(
        predictions[i]["detected_code"] == true_codes[i] for i in held_out_ids
    ) >= 0.97 * len(held_out_ids)
    assert predictions[true_codes.index("ur")]["user_language"] == "hi"
    assert [tuple(predictions[i])[2:] for i in (-1, -2)] == [(None, "en")] * 2


def test_invalid_tags_do_not_affect_weights_of_valid_languages(spark):
    valid = {"text": ["my score please", "मेरा स्कोर"], "language_code": ["en", "hi"]}
    invalid = {
        "text": ["score"] * 400,
        "language_code": [f"tag {i}" for i in range(400)],
    }
    clean_weights_df = language.LanguageDetector.fit(
        make_utterances_df(spark, **valid)
    ).weights
    noisy_weights_df = language.LanguageDetector.fit(
        make_utterances_df(
            spark, **{name: valid[name] + invalid[name] for name in valid}
        )
    ).weights
    assert_same_rows(noisy_weights_df.filter("tag IN ('en', 'hi')"), clean_weights_df)
    assert noisy_weights_df.select("tag").distinct().count() == 402


def test_no_language_is_detected_without_tagged_messages(spark):
    assert tuple(
        language.detect_language(make_utterances_df(spark, text=["hello"])).first()
    )[2:] == (None, "en")


def test_localizations_cover_every_reply_topic_and_language():
    topics = {
        rule.intent.removeprefix(assistant.LESSON_INTENT_PREFIX)
        for parent_rule in assistant.INTENT_RULES
        for rule in (parent_rule, *parent_rule.narrower)
        if rule.intent.startswith(assistant.LESSON_INTENT_PREFIX)
    }
    for code in set(assistant.LANGUAGE_NAMES) - {assistant.ENGLISH}:
        assert set(LOCALIZED_REPLIES[code]) == set(assistant.REPLIES)
        assert assistant.TOPIC_PLACEHOLDER in LOCALIZED_REPLIES[code][assistant.LESSON]
        assert set(LOCALIZED_TOPICS[code]) == topics


def test_uses_first_available_translation_and_localizes_reply(spark):
    utterances_df = make_utterances_df(
        spark,
        text=["ऋण सिखाओ", "ऋण  सिखाओ?", "my score", "मदद", None],
        english_text=["teach loans", None, None, None, None],
        language_code=["hi", None, "en", "mr", "hi"],
    )
    localized_rows = sorted(conversations.localize_replies(utterances_df).collect())
    assert [
        (row["translation_source"], row["english_text"], row["intent"])
        for row in localized_rows
    ] == [
        ("supplied", "teach loans", "literacy_loans"),
        ("memory", "teach loans", "literacy_loans"),
        ("original", "my score", "score_check"),
        ("untranslated", None, "unknown"),
        ("original", "", ""),
    ]
    assert localized_rows[1]["local_reply"] == LOCALIZED_REPLIES["hi"]["lesson"].format(
        topic=LOCALIZED_TOPICS["hi"]["loans"]
    )
    assert localized_rows[2]["local_reply"] == localized_rows[2]["reply"]
    assert localized_rows[3]["local_reply"] == LOCALIZED_REPLIES["mr"]["fallback"]


def test_answers_use_sender_score_or_matching_lesson(spark):
    utterances_df = make_utterances_df(
        spark,
        text=[
            "my score",
            "why is my score low",
            "my score",
            "my score",
            "teach me",
            "teach me",
            "help",
        ],
        user_id=["u", "u", "U", None, None, "u", "u"],
        embedding=[None, None, None, None, [1.0], [0.0], [1.0]],
    )
    modules_df = table(
        spark, "lesson_modules", [{"chunks": [{"text": "Save.", "embedding": [1.0]}]}]
    )
    answers = conversations.answer_messages(
        utterances_df, table(spark, "issued_scores", [{}]), lesson_chunks(modules_df), 1
    )
    answers = sorted(answers.collect())
    score_answer = ("score", 600, "Fair", "financial_awareness", None)
    standard_answer = ("standard", None, None, None, None)
    lesson_answer = ("lesson", None, None, None, "M_chunk_00")
    assert [row[4:9] for row in answers] == [
        score_answer,
        score_answer,
        standard_answer,
        standard_answer,
        lesson_answer,
        standard_answer,
        standard_answer,
    ]
    assert answers[0]["reply"] == "Your credit score is 600 (Fair)."
    assert "600" in answers[1]["reply"] and "financial awareness" in answers[1]["reply"]
    assert (
        answers[2]["reply"] == assistant.REPLIES["score_check"]
        and "Save." in answers[4]["reply"]
    )
