"""DuckDB SQL equivalents of the plans in :mod:`feedpulse.plans.dimensions`."""

from feedpulse.operators.activity_sql import (
    CTR,
    EVENTS_CTE,
    LIKE_COUNT,
    MEASURE_SUMS,
    USER_DAYS_CTE,
    USER_MEASURES_CTE,
    VIEW_COUNT,
    mart,
    dimension_slices_sql,
)

SLICE_BY_OS = mart("os")

SLICE_BY_GENDER = mart("gender")

SLICE_BY_AGE = mart("age")

CORRECTED_DIMENSION_MART = f"""WITH {USER_MEASURES_CTE},
    users AS (
        SELECT m.*, age, gender, os
        FROM all_measures m LEFT JOIN feed_actions f ON f.user_id = m.user_id AND time::DATE <= date
        QUALIFY 1 = row_number() OVER (PARTITION BY m.user_id, date
            ORDER BY time DESC, age DESC NULLS LAST, gender DESC NULLS LAST, os DESC NULLS LAST))
    SELECT date AS event_date, dimension, dimension_value, {MEASURE_SUMS}
    FROM {dimension_slices_sql("users", "os", "gender", "age")} GROUP BY ALL"""

MART_RECONCILIATION = f"""WITH {EVENTS_CTE}, {USER_DAYS_CTE},
    owned AS (
        SELECT time::DATE AS date, action || 's' AS measure, user_id
        FROM feed_actions WHERE action IN ('view', 'like')
        UNION ALL SELECT time::DATE, 'messages_sent', user_id FROM message_actions
        UNION ALL SELECT time::DATE, 'messages_received', receiver_id FROM message_actions),
    fates AS (
        SELECT date, measure, n, CASE WHEN owned.user_id IS NULL THEN 'no_user'
            WHEN measure LIKE 'messages%' AND messages_sent IS NULL THEN 'one_way'
            WHEN n IS NULL THEN 'no_profile' ELSE 'counted' END AS fate
        FROM owned LEFT JOIN two_way USING (date, user_id)
        LEFT JOIN (SELECT user_id, count(*) AS n FROM profiles GROUP BY ALL) USING (user_id)),
    grid AS (
        SELECT date, unnest(['views', 'likes', 'messages_sent', 'messages_received']) AS measure
        FROM (SELECT DISTINCT time::DATE AS date FROM events WHERE time IS NOT NULL))
    SELECT date, measure, count(fate) AS log_total, count(*) FILTER (fate = 'no_user') AS no_user,
           count(*) FILTER (fate = 'one_way') AS one_way,
           count(*) FILTER (fate = 'no_profile') AS no_profile,
           coalesce(sum(n - 1) FILTER (fate = 'counted'), 0)::BIGINT AS double_counted,
           log_total - no_user - one_way - no_profile + double_counted AS mart_total
    FROM grid LEFT JOIN fates USING (date, measure) GROUP BY date, measure"""

ENGAGEMENT_CUBE = f"""
    SELECT date, coalesce(nullif(concat_ws(',',
               if(grouping(os) = 0, 'os', NULL), if(grouping(gender) = 0, 'gender', NULL),
               if(grouping(age) = 0, 'age', NULL), if(grouping(source) = 0, 'source', NULL)
           ), ''), 'all') AS sliced_by, os, gender, age, source,
           count(DISTINCT user_id) AS users, {VIEW_COUNT} AS views, {LIKE_COUNT} AS likes, {CTR} AS ctr
    FROM (SELECT *, time::DATE AS date FROM feed_actions WHERE time IS NOT NULL)
    GROUP BY date, CUBE (os, gender, age, source)"""

METRIC_CHANGE_DRIVERS = f"""
    WITH days AS (
        SELECT time::DATE AS date FROM feed_actions
        INTERSECT SELECT time::DATE + 1 FROM feed_actions),
    slices AS (
        SELECT date, action || 's' AS metric, dimension, dimension_value,
               count(*) FILTER (time::DATE = date) AS value,
               count(*) FILTER (time::DATE < date) AS previous_value
        FROM days JOIN {dimension_slices_sql("feed_actions", "os", "gender", "age", "source")}
          ON time::DATE BETWEEN date - 1 AND date
        WHERE action IN ('view', 'like') GROUP BY ALL)
    SELECT date, metric, dimension,
           (row_number() OVER (w ORDER BY abs(value - previous_value) DESC,
                                          dimension_value NULLS FIRST))::INT AS position,
           dimension_value, value, previous_value, value - previous_value AS change,
           change * 100 / nullif(sum(previous_value) OVER w, 0) AS pct_points
    FROM slices WINDOW w AS (PARTITION BY date, metric, dimension)
    QUALIFY position <= 3 AND change != 0"""

CTR_CHANGE_DECOMPOSITION = f"""
    WITH days AS (
        SELECT time::DATE AS date, {CTR} AS ctr, {VIEW_COUNT} AS all_views
        FROM feed_actions GROUP BY ALL HAVING all_views > 0),
    slices AS (
        SELECT date, dimension, dimension_value, {CTR} AS rate, {VIEW_COUNT} / all_views AS share
        FROM {dimension_slices_sql("feed_actions", "os", "gender", "age", "source")}
        JOIN days ON date = time::DATE GROUP BY 1, 2, 3, all_views)
    SELECT d.date, s.dimension, d.ctr, d.ctr - e.ctr AS ctr_change,
           coalesce(sum((s.share + b.share) / 2 * (s.rate - b.rate)), 0) AS rate_effect,
           ctr_change - rate_effect AS mix_effect
    FROM days d JOIN days e ON e.date = d.date - 1 JOIN slices s ON s.date = d.date
    LEFT JOIN slices b ON b.date = e.date AND b.dimension = s.dimension
     AND b.dimension_value IS NOT DISTINCT FROM s.dimension_value
    GROUP BY 1, 2, 3, 4"""
