"""DuckDB reference SQL for the queries in `lessons` that do not fit a model."""

from thinfile.operators import tutoring
from thinfile.queries.common_sql import quote_literal

_CHUNKS = """(
    SELECT printf('%s_chunk_%02d', module_id, position - 1) AS chunk_id, module_id AS doc_id, title, topic,
        difficulty, chunk.text AS text, (position - 1)::INT AS chunk_index, chunk.embedding AS embedding
    FROM (SELECT * EXCLUDE (chunks, quiz), unnest(chunks) AS chunk, generate_subscripts(chunks, 1) AS position
        FROM lesson_modules))"""

PUBLISH_LESSON_CHUNKS = f"SELECT * EXCLUDE (embedding) FROM {_CHUNKS}"

PUBLISH_QUIZ_BANK = """
SELECT printf('%s_quiz_%02d', module_id, position - 1) AS quiz_id, module_id, item.question AS question,
    to_json(item.options)::VARCHAR AS options, item.answer AS correct_answer_index
FROM (SELECT module_id, unnest(quiz) AS item, generate_subscripts(quiz, 1) AS position FROM lesson_modules)"""

_IS_VALID_EMBEDDING = "len(embedding) = 32 AND list_count(embedding) = 32 AND (list_max(embedding) > 0 OR list_min(embedding) < 0)"

_TOP_HITS = f"""(
    SELECT utterance_id,
        (row_number() OVER (PARTITION BY utterance_id ORDER BY similarity_score DESC, chunk_id))::INT AS hit_rank,
        chunk_id, similarity_score
    FROM (
        SELECT utterance_id, chunk_id,
            list_cosine_similarity(q.embedding::DOUBLE[], c.embedding::DOUBLE[]) AS similarity_score
        FROM (SELECT DISTINCT utterance_id, embedding FROM utterances WHERE {_IS_VALID_EMBEDDING}) q,
            (SELECT chunk_id, embedding FROM {_CHUNKS} WHERE text IS NOT NULL AND {_IS_VALID_EMBEDDING}) c)
    QUALIFY hit_rank <= 3)"""

_RETRIEVED_CHUNKS = f"""(
    SELECT utterance_id, list(chunk_id ORDER BY hit_rank) AS ids, list(text ORDER BY hit_rank) AS texts
    FROM {_TOP_HITS} JOIN {_CHUNKS} USING (chunk_id) GROUP BY 1)"""

RETRIEVE_TOP_CHUNKS = f"""
SELECT utterance_id, hit_rank, chunk_id, doc_id AS module_id, title, topic, difficulty, chunk_index, similarity_score
FROM {_TOP_HITS} JOIN {_CHUNKS} USING (chunk_id)"""

_GUIDANCE_CASES = " ".join(
    f"WHEN '{level}' THEN {quote_literal(text)}"
    for level, text in tutoring.LEVEL_GUIDANCE.items()
)

BUILD_PROMPTS = f"""
SELECT utterance_id, coalesce(english_text, text, '') AS question,
    if(literacy_level IN ('low', 'high'), literacy_level, 'medium') AS level,
    list_aggregate(texts, 'string_agg', chr(10) || chr(10)) AS context,
    {quote_literal(tutoring.PROMPT_PREFIX)} || CASE level {_GUIDANCE_CASES} END || {quote_literal(tutoring.PROMPT_PASSAGES_HEADER)} || context
        || {quote_literal(tutoring.PROMPT_QUESTION_HEADER)} || question || {quote_literal(tutoring.PROMPT_SUFFIX)} AS prompt
FROM (SELECT DISTINCT * FROM utterances) JOIN {_RETRIEVED_CHUNKS} USING (utterance_id)"""

_TRIM_PATTERN = r"^[\s\pZ]+|[\s\pZ]+$"

ANSWER_LESSON_QUESTIONS = f"""
SELECT utterance_id, coalesce(ids, []) AS chunk_ids, texts[1] AS passage,
    regexp_replace(string_split(texts[-1], '.')[-2], '{_TRIM_PATTERN}', '', 'g') AS tip,
    if(passage IS NULL, {quote_literal(tutoring.FALLBACK_ANSWER)}, {quote_literal(tutoring.ANSWER_PREFIX)} || passage
        || if(tip <> '', {quote_literal(tutoring.ANSWER_TIP_PREFIX)} || tip || '.', '')) AS answer
FROM (SELECT DISTINCT utterance_id FROM utterances WHERE embedding IS NOT NULL)
    LEFT JOIN {_RETRIEVED_CHUNKS} USING (utterance_id)"""

GRADE_QUIZZES = """
SELECT sheet_id, user_id, s.module_id, if(m.module_id IS NULL, 'unknown_module', 'graded') AS status,
    topic AS topic_category, difficulty AS difficulty_level,
    if(status = 'graded', coalesce(len(quiz), 0), NULL)::INT AS question_count,
    len([i FOR i IN range(1, question_count + 1) IF answers[i] = quiz[i].answer])::INT AS correct_count,
    if(question_count = 0, 0, 100 * correct_count // question_count) AS quiz_score,
    quiz_score >= 60 AS completion_flag, time_spent_seconds, submitted_at AS session_timestamp, language_used
FROM (SELECT DISTINCT * FROM quiz_sheets) s LEFT JOIN lesson_modules m ON s.module_id = m.module_id"""

MODULE_PROGRESS = f"""
WITH passes AS (SELECT DISTINCT user_id, module_id, true AS passed FROM ({GRADE_QUIZZES}) WHERE completion_flag)
SELECT user_id, module_id, if(passed, 'completed', 'available') AS status,
    count(passed) OVER (PARTITION BY user_id) AS modules_completed,
    count(passed) OVER (PARTITION BY user_id) / count(*) OVER (PARTITION BY user_id) AS progress
FROM (
    SELECT user_id, unnest((SELECT list(module_id) FROM lesson_modules)) AS module_id
    FROM (SELECT DISTINCT user_id FROM quiz_sheets WHERE user_id IS NOT NULL))
    LEFT JOIN passes USING (user_id, module_id)"""
