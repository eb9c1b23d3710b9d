"""DuckDB reference queries for :mod:`feedpulse.plans.content`."""

from feedpulse.operators.activity_sql import CTR, LIKE_COUNT, VIEW_COUNT

_ACTIONS_CTE = """actions AS (
    SELECT * FROM feed_actions
    WHERE post_id IS NOT NULL AND time IS NOT NULL AND action IN ('view', 'like'))"""

LIKE_ATTRIBUTION = f"""WITH {_ACTIONS_CTE},
    likes AS (
        SELECT user_id, post_id, time AS like_time, count(*) AS like_rows
        FROM actions WHERE action = 'like' AND user_id IS NOT NULL GROUP BY ALL)
    SELECT l.*, max(time) AS view_time,
           (epoch_us(like_time) - epoch_us(max(time))) / 1e6 AS seconds_to_like
    FROM likes l LEFT JOIN (SELECT * FROM actions WHERE action = 'view') v
      ON v.user_id = l.user_id AND v.post_id = l.post_id
     AND time BETWEEN like_time - INTERVAL 24 HOUR AND like_time
    GROUP BY 1, 2, 3, 4"""

TOP_POSTS_DAILY = f"""WITH {_ACTIONS_CTE},
    posts AS (
        SELECT time::DATE AS date, post_id, {VIEW_COUNT} AS views, {LIKE_COUNT} AS likes,
               count(DISTINCT user_id) FILTER (action = 'view') AS viewers, {CTR} AS ctr
        FROM actions GROUP BY ALL HAVING views > 0)
    SELECT date, (row_number() OVER (w ORDER BY views DESC, likes DESC, post_id))::INT AS position,
           * EXCLUDE (date), views / sum(views) OVER w AS view_share
    FROM posts WINDOW w AS (PARTITION BY date) QUALIFY position <= 10"""

POST_PERFORMANCE = f"""WITH {_ACTIONS_CTE},
    posts AS (
        SELECT post_id, {VIEW_COUNT} AS views, {LIKE_COUNT} AS likes,
               count(DISTINCT user_id) FILTER (action = 'view') AS viewers,
               count(DISTINCT user_id) FILTER (action = 'like') AS likers, {CTR} AS ctr,
               list(time ORDER BY time) FILTER (action = 'view') AS times
        FROM actions GROUP BY ALL)
    SELECT * EXCLUDE (times), times[1] AS first_view, times[(views + 1) // 2] AS half_views_at,
           times[-1] AS last_view
    FROM posts"""
