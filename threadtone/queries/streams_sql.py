"""DuckDB statements of the final results in :mod:`threadtone.queries.streams`."""

from threadtone.queries.ingest_sql import INGEST_COMMENT_DUMP
from threadtone.queries.reports_sql import LATEST_SCORED, SENTIMENT_BY_DAY
from threadtone.queries.scoring_sql import SCORE_COMMENTS
from threadtone.queries.shared_sql import SCORED_COMMENTS, SENTIMENT_AGGREGATES, utc_day

STREAM_INGEST_COMMENTS = (
    f"SELECT *, {utc_day('created_utc')} AS date FROM ({INGEST_COMMENT_DUMP})"
)

STREAM_SCORE_COMMENTS = SCORE_COMMENTS

STREAM_SENTIMENT_BY_DAY = SENTIMENT_BY_DAY

STREAM_LATEST_STORY_SENTIMENT = (
    f"SELECT submission_id, {SENTIMENT_AGGREGATES} FROM {LATEST_SCORED} GROUP BY 1"
)

STREAM_SLIDING_SENTIMENT = f"""
    SELECT (created_time // 3600 - hours_back) * 3600 AS window_start, {SENTIMENT_AGGREGATES}
    FROM {SCORED_COMMENTS}, range(6) AS offsets(hours_back)
    WHERE created_time BETWEEN 0 AND 253402300799 AND retrieved_on BETWEEN 0 AND 253402300799
        AND CAST(retrieved_on AS HUGEINT) - created_time BETWEEN 0 AND 86400
    GROUP BY ALL"""

STREAM_STORY_BURSTS = f"""
    WITH pauses AS (
        SELECT submission_id, created_time, is_positive, is_negative, created_time
            - lag(created_time) OVER (PARTITION BY submission_id ORDER BY created_time) AS pause
        FROM {SCORED_COMMENTS} WHERE date IS NOT NULL
    ), numbered AS (
        SELECT *, count(*) FILTER (pause > 1800)
            OVER (PARTITION BY submission_id ORDER BY created_time) AS burst
        FROM pauses
    )
    SELECT submission_id, min(created_time) AS first_time, max(created_time) AS last_time, {SENTIMENT_AGGREGATES}
    FROM numbered GROUP BY submission_id, burst"""

STREAM_FIRST_DAY_REACTION = f"""
    SELECT submission_id, {SENTIMENT_AGGREGATES} FROM {SCORED_COMMENTS}
    WHERE date IS NOT NULL AND {utc_day("story_time")} IS NOT NULL
        AND CAST(created_time AS HUGEINT) - story_time BETWEEN 0 AND 86399
    GROUP BY ALL"""
