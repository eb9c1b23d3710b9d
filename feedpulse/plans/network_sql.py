"""DuckDB reference queries for :mod:`feedpulse.plans.network`.

Algorithms that iterate until convergence are not covered.
"""

_EDGES_CTE = """links AS MATERIALIZED (
    SELECT a, b, count(*) AS weight
    FROM (SELECT user_id AS a, receiver_id AS b FROM message_actions
          UNION ALL SELECT receiver_id, user_id FROM message_actions)
    WHERE a != b GROUP BY ALL)"""

MESSENGER_TRIANGLES = f"""WITH {_EDGES_CTE},
    closed AS (
        SELECT x.a, count(*) AS n FROM links x JOIN links y ON y.a = x.a AND x.b < y.b
        JOIN links z ON z.a = x.b AND z.b = y.b GROUP BY ALL)
    SELECT a AS user_id, contacts, coalesce(n, 0) AS triangles,
           triangles / nullif(contacts * (contacts - 1) / 2, 0) AS clustering
    FROM (SELECT a, count(*) AS contacts FROM links GROUP BY ALL) LEFT JOIN closed USING (a)"""


def _label_propagation_cte(step: int) -> str:
    return f"""labels_{step + 1} AS MATERIALIZED (
        SELECT v.a, label FROM votes v JOIN labels_{step} l ON l.a = v.b GROUP BY v.a, label
        QUALIFY row_number() OVER (PARTITION BY v.a ORDER BY sum(weight) DESC, label) = 1)"""


MESSENGER_COMMUNITIES = f"""WITH {_EDGES_CTE},
    votes AS (SELECT * FROM links UNION ALL SELECT a, a, max(weight) FROM links GROUP BY a),
    labels_0 AS (SELECT DISTINCT a, a AS label FROM links),
    {", ".join(map(_label_propagation_cte, range(10)))}
    SELECT a AS user_id, label AS community_id, count(*) OVER (PARTITION BY label) AS community_size
    FROM labels_10"""
