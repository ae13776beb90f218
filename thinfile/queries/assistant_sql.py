"""DuckDB reference SQL for the queries in `assistant` that do not train a model."""

from thinfile.operators.assistant import REPLIES, TOPIC_PLACEHOLDER
from thinfile.plans.conversations import COMPONENT_ADVICE
from thinfile.queries.common_sql import band, quote_literal
from thinfile.queries.lessons_sql import ANSWER_LESSON_QUESTIONS
from thinfile.queries.scores_sql import WEAKEST_COMPONENT

_CLASSIFIED_UTTERANCES = """(
    SELECT *, CASE
        WHEN regexp_matches(words, 'score|credit|rating|cibil') THEN CASE
            WHEN regexp_matches(words, 'why|low|reason|less|improve') THEN 'score_explanation'
            WHEN regexp_matches(words, 'increase|better|raise') THEN 'score_improvement'
            ELSE 'score_check' END
        WHEN regexp_matches(words, 'learn|teach|explain|what is|tell me about') THEN CASE
            WHEN regexp_matches(words, 'loan|emi|borrow') THEN 'literacy_loans'
            WHEN regexp_matches(words, 'save|saving|budget') THEN 'literacy_savings'
            WHEN regexp_matches(words, 'upi|digital|online') THEN 'literacy_upi'
            WHEN regexp_matches(words, 'interest|rate') THEN 'literacy_interest'
            ELSE 'literacy_general' END
        WHEN regexp_matches(words, 'help|what can|menu|options') THEN 'help'
        WHEN regexp_matches(words, 'profile|income|change|update') THEN 'profile_update'
        ELSE 'unknown' END AS matched
    FROM (SELECT DISTINCT *, lower(coalesce(english_text, text)) AS words FROM utterances))"""

CLASSIFY_INTENT = (
    f"SELECT utterance_id, matched AS intent FROM {_CLASSIFIED_UTTERANCES}"
)

_REPLY_CASES = " ".join(
    f"WHEN '{reply_kind}' THEN {quote_literal(text)}"
    for reply_kind, text in REPLIES.items()
)

ROUTE_UTTERANCES = f"""
SELECT utterance_id,
    CASE WHEN coalesce(text, '') = '' THEN 'en' WHEN language_code IN ('bn', 'pa', 'ur') THEN 'hi'
        WHEN language_code IN ('hi', 'mr', 'te', 'kn', 'ta', 'gu', 'or') THEN language_code
        ELSE 'en' END AS user_language,
    CASE user_language WHEN 'hi' THEN 'Hindi' WHEN 'mr' THEN 'Marathi' WHEN 'te' THEN 'Telugu'
        WHEN 'en' THEN 'English' WHEN 'kn' THEN 'Kannada' WHEN 'ta' THEN 'Tamil' WHEN 'gu' THEN 'Gujarati'
        WHEN 'or' THEN 'Odia' END AS language_name,
    if(coalesce(text, '') = '', '', matched) AS intent,
    CASE WHEN intent = '' THEN 'no_input' WHEN starts_with(intent, 'literacy_') THEN 'lesson'
        WHEN intent IN ('profile_update', 'unknown') THEN 'fallback' ELSE intent END AS reply_kind,
    if(reply_kind = 'lesson', intent[10:], NULL) AS topic,
    replace(CASE reply_kind {_REPLY_CASES} END, '{TOPIC_PLACEHOLDER}', coalesce(topic, '')) AS reply
FROM {_CLASSIFIED_UTTERANCES}"""

_ADVICE_CASES = " ".join(
    f"WHEN '{component}' THEN {quote_literal(advice)}"
    for component, advice in COMPONENT_ADVICE.items()
)

ANSWER_ASSISTANT_MESSAGES = f"""
WITH messages AS (
    FROM ({ROUTE_UTTERANCES}) JOIN (SELECT DISTINCT utterance_id, user_id FROM utterances) USING (utterance_id)),
cards AS (
    SELECT user_id, credit_score, {band()} AS score_band, {WEAKEST_COMPONENT} AS weakest_component FROM issued_scores)
SELECT m.utterance_id, m.user_id, user_language, intent,
    CASE WHEN credit_score IS NOT NULL THEN 'score' WHEN len(chunk_ids) > 0 THEN 'lesson' ELSE 'standard' END AS source,
    credit_score, score_band, weakest_component, chunk_ids[1] AS chunk_id,
    CASE source WHEN 'standard' THEN m.reply WHEN 'lesson' THEN answer
        ELSE 'Your credit score is ' || credit_score || ' (' || score_band || ').' || if(intent = 'score_check', '',
            ' Its weakest part is ' || replace(weakest_component, '_', ' ') || '. '
            || CASE weakest_component {_ADVICE_CASES} END) END AS reply
FROM messages m
    LEFT JOIN cards c ON c.user_id = if(starts_with(intent, 'score_'), m.user_id, NULL)
    LEFT JOIN ({ANSWER_LESSON_QUESTIONS}) a
        ON a.utterance_id = if(starts_with(intent, 'literacy_'), m.utterance_id, NULL)"""
