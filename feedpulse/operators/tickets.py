"""Range join of readings to the on-call tickets that cover them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.times import to_event_date
from feedpulse.operators.series import SERIES_KEYS


def explode_ticket_days(incidents: DataFrame, points: DataFrame) -> DataFrame:
    """Explode each ticket into one row per ``date`` it covers within the time range of ``points``.

    A ticket whose end is null or precedes its start covers only its start time. Bucketing by day
    turns the range join into an equi-join that compares a ticket with one day's readings at a time.
    Clamping to the time range prevents a row explosion for tickets left open for years.
    """
    time_range = points.agg(
        F.struct(F.min("ts").alias("first"), F.max("ts").alias("last"))
    ).scalar()
    return (
        incidents.withColumns(
            {"end_ts": F.greatest("start_ts", "end_ts"), "span": time_range}
        )
        .where("start_ts <= span.last AND end_ts >= span.first")
        .selectExpr(
            "* EXCEPT (span)",
            """explode(sequence(
                date(greatest(start_ts, span.first)), date(least(end_ts, span.last)))) AS date""",
        )
    )


def join_tickets(readings: DataFrame, tickets: DataFrame) -> DataFrame:
    """Left-join readings to every covering ticket, adding ``incident_id`` (null if unmatched)."""
    left = readings.withColumn("date", to_event_date("ts")).alias("r")
    right = tickets.alias("t")
    keys_match = " AND ".join(f"r.{name} = t.{name}" for name in (*SERIES_KEYS, "date"))
    join_condition = F.expr(f"{keys_match} AND r.ts BETWEEN t.start_ts AND t.end_ts")
    return (
        left.join(right, join_condition, "left")
        .select("r.*", "t.incident_id")
        .drop("date")
    )
