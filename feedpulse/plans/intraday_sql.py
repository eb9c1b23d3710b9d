"""DuckDB SQL equivalents of the plans in :mod:`feedpulse.plans.intraday`."""

from feedpulse.operators.activity_sql import (
    ACTIVITY_CTE,
    CTR,
    LIKE_COUNT,
    VIEW_COUNT,
    dimension_slices_sql,
)
from feedpulse.operators.bands_sql import bucket_metrics_sql, judged, unpivot_cte

_BUCKET_TS = "time_bucket(INTERVAL 15 MINUTE, time) AS ts"
_FEED_METRICS = f"""count(DISTINCT user_id) AS active_users_feed,
    {VIEW_COUNT} AS views, {LIKE_COUNT} AS likes, {CTR} AS ctr"""

FEED_INTRADAY = f"""WITH {ACTIVITY_CTE}
    SELECT {_BUCKET_TS}, date, {_FEED_METRICS} FROM activity WHERE in_feed GROUP BY ALL"""

MESSAGES_INTRADAY = f"""WITH {ACTIVITY_CTE}
    SELECT {_BUCKET_TS}, date, count(DISTINCT user_id) AS active_users_mess, count(*) AS messages
    FROM activity WHERE NOT in_feed GROUP BY ALL"""

INTRADAY_METRICS = (
    f"SELECT ts, ts::DATE AS date, * EXCLUDE (ts) FROM ({bucket_metrics_sql()})"
)

METRICS_LONG = f"WITH {unpivot_cte(bucket_metrics_sql())} SELECT * FROM series"

_SEGMENT_METRICS_SQL = f"""WITH {ACTIVITY_CTE}
    SELECT dimension, dimension_value, {_BUCKET_TS}, {_FEED_METRICS}
    FROM {dimension_slices_sql("activity", "os", "gender", "age", "source")} WHERE in_feed GROUP BY ALL"""

SEGMENT_ANOMALY_ALERTS = f"""
    WITH {unpivot_cte(_SEGMENT_METRICS_SQL, "dimension, dimension_value, ts")},
         {judged("dimension, dimension_value, metric")}
    SELECT dimension, dimension_value, metric, ts, value FROM judged WHERE is_alert"""

# Cap gap filling at 30 days: no window looks back that far, so later empty buckets are identical.
_GAP_FILLED_BUCKETS_SQL = f"""WITH {ACTIVITY_CTE}
    SELECT ts, coalesce(COLUMNS('active|views|likes|messages'), 0), ctr
    FROM (SELECT DISTINCT unnest(generate_series(since, until, INTERVAL 15 MINUTE)) AS ts
          FROM (SELECT min(ts) AS since,
                       least(max(ts) + INTERVAL 30 DAY, max(max(ts)) OVER ()) AS until
                FROM (SELECT {_BUCKET_TS}, date FROM activity) GROUP BY date))
    LEFT JOIN ({FEED_INTRADAY}) USING (ts) LEFT JOIN ({MESSAGES_INTRADAY}) USING (ts)"""

GAP_FILLED_ALERTS = f"""WITH {unpivot_cte(_GAP_FILLED_BUCKETS_SQL)}, {judged("metric")},
    audiences AS (
        SELECT ts, metric, value,
               count(*) FILTER (value > 0) OVER (PARTITION BY metric ORDER BY ts) AS silence,
               list_median(list(value) OVER (PARTITION BY metric, ts::TIME ORDER BY ts
                                             ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)) AS usual
        FROM series WHERE metric LIKE 'active_users%'),
    overdue AS (
        SELECT metric, min(ts) AS ts, silence
        FROM (FROM audiences WHERE value = 0
              QUALIFY sum(usual) OVER (PARTITION BY metric, silence ORDER BY ts) >= 12)
        GROUP BY metric, silence)
    SELECT ts, metric, value, deviation_pct, if(is_alert, 'bands', 'silence') AS reason
    FROM judged LEFT JOIN overdue USING (ts, metric) WHERE is_alert OR silence IS NOT NULL"""


def _alerts_sql(condition: str) -> str:
    return f"""(WITH {unpivot_cte(bucket_metrics_sql(condition))}, {judged("metric")}
                SELECT ts, metric FROM judged WHERE is_alert)"""


_RAISED_ALERTS_SQL = " UNION ALL ".join(
    f"SELECT *, {wait} AS wait_minutes FROM "
    + _alerts_sql(
        f"loaded_at < time_bucket(INTERVAL 15 MINUTE, time) + INTERVAL {15 + wait} MINUTE"
    )
    for wait in (0, 5, 30, 120)
)

ALERT_WAIT_BACKTEST = f"""
    WITH raised AS MATERIALIZED ({_RAISED_ALERTS_SQL}), complete AS MATERIALIZED {_alerts_sql("true")},
    cases AS (
        SELECT *, unnest([0, 5, 30, 120]) AS wait_minutes
        FROM (SELECT ts, metric FROM raised UNION SELECT ts, metric FROM complete))
    SELECT wait_minutes, metric, count(*) FILTER (r.ts = c.ts) AS confirmed,
           count(r.ts) - confirmed AS spurious, count(c.ts) - confirmed AS missed
    FROM cases LEFT JOIN raised r USING (ts, metric, wait_minutes)
               LEFT JOIN complete c USING (ts, metric)
    GROUP BY wait_minutes, metric"""
