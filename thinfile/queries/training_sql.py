"""DuckDB reference SQL for the queries in `training` that do not fit a model."""

from thinfile.queries.common_sql import PROFILES

HOLDOUT_SPLIT = f"""
SELECT user_id, (NOT default_flag)::INT AS label,
    ('0x' || md5('42:' || user_id)[1:8])::BIGINT < 0.2 * 4294967296 AS held_out
FROM {PROFILES}"""

SEGMENT_INDEX = f"""
WITH numbers AS (
    SELECT segment, row_number() OVER (ORDER BY count(*) DESC, segment) - 1 AS number
    FROM {PROFILES} WHERE segment IS NOT NULL GROUP BY segment)
SELECT user_id, segment, coalesce(number, (SELECT count(*) FROM numbers))::INT AS segment_idx
FROM {PROFILES} LEFT JOIN numbers USING (segment)"""
