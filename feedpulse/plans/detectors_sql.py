"""DuckDB SQL equivalents of the non-iterative plans in :mod:`feedpulse.plans.detectors`."""

from feedpulse.operators.bands_sql import READINGS_CTE, judged
from feedpulse.operators.ordered_sql import in_sessions

SEASONAL_ANOMALIES = f"""WITH {READINGS_CTE}
    SELECT s.*, median(p.value) AS expected,
           4 * quantile_cont(p.value, 0.25) - 3 * quantile_cont(p.value, 0.75) AS low,
           4 * quantile_cont(p.value, 0.75) - 3 * quantile_cont(p.value, 0.25) AS up,
           count(p.value)::INT AS peers
    FROM series s JOIN series p
      ON p.app_id = s.app_id AND p.metric = s.metric AND p.ts::TIME = s.ts::TIME
     AND p.ts >= s.ts - INTERVAL 7 DAY AND p.ts < s.ts
    GROUP BY 1, 2, 3, 4 HAVING peers >= 5 AND (s.value < low - 1e-9 OR s.value > up + 1e-9)"""

ALERT_EPISODES = f"""
    WITH {READINGS_CTE}, {judged()}, {in_sessions("judged WHERE is_alert", "app_id", "ts")}
    SELECT app_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS alerts,
           count(DISTINCT metric) AS metrics
    FROM in_sessions GROUP BY app_id, session_number"""

_TICKET_JOIN_CONDITION = """i.app_id = a.app_id AND i.metric = a.metric
    AND ts BETWEEN start_ts AND greatest(start_ts, end_ts)"""
_SETTING_JOIN_CONDITION = "a.multiplier = s.multiplier AND a.n = s.n"

DETECTOR_BACKTEST = f"""WITH {READINGS_CTE},
    settings AS (
        SELECT multiplier, unnest([5, 6, 12]) AS n FROM (SELECT unnest([2, 3, 4]) AS multiplier)),
    trials AS (
        SELECT *, unnest([5, 6, 12]) AS n
        FROM (SELECT *, unnest([2, 3, 4]) AS multiplier FROM series)),
    {judged("multiplier, n, app_id, metric", length="n", multiplier="multiplier", source="trials")},
    fired AS MATERIALIZED (SELECT multiplier, n, app_id, metric, ts FROM judged WHERE is_alert),
    scores AS (
        SELECT *, (SELECT count(*) FROM fired a WHERE {_SETTING_JOIN_CONDITION}) AS alerts,
            (SELECT count(*) FROM fired a SEMI JOIN incidents i ON {_TICKET_JOIN_CONDITION}
             WHERE {_SETTING_JOIN_CONDITION}) AS true_alerts,
            (SELECT count(DISTINCT incident_id) FROM fired a JOIN incidents i ON {_TICKET_JOIN_CONDITION}
             WHERE {_SETTING_JOIN_CONDITION}) AS caught
        FROM settings s)
    SELECT *, true_alerts / nullif(alerts, 0) AS precision,
           caught / nullif((SELECT count(*) FROM incidents), 0) AS recall
    FROM scores"""
