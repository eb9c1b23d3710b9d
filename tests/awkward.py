"""Small synthetic tables of edge cases that commonly break queries.

They cover nulls in every nullable column, duplicates, ties, timestamps a microsecond either side of
every boundary, hot keys, long chains, extreme ids, unusual strings and DST transitions.
"""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.support import at, feed_row, message_row, write_tables

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
QUARTER = 15 * MINUTE
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

EDGE_CASE_TEXTS = [
    "",
    " iOS ",
    "ios",
    'a\t"b"\\n',
    "line\r\nbreak",
    "\\N",
    "é",
    "é",
    "～",
    "😀",
]
USERS = [*range(2, 40), 0, -7, 2**63 - 1, -(2**63)]
HOT_USER = 1

# The first time falls in the Los Angeles DST gap; the second is just before DST ends in Berlin.
DST_TRANSITIONS = [datetime(2023, 3, 12, 2, 30), datetime(2023, 10, 29, 0, 30)]


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    return write_tables(
        folder,
        feed_actions=_generate_feed(rng),
        message_actions=_generate_messages(rng),
        export_lines=_generate_export_lines(rng),
        metric_points=_generate_metric_points(rng),
        incidents=_generate_incidents(rng),
        send_requests=_generate_send_requests(rng),
        mart_history=_generate_mart_history(rng),
    )


def write_degenerate_tables(folder: Path) -> str:
    """Write minimal tables whose rows are null, far out of range, constant or not bucket-aligned."""
    now = at("20 10:00")
    far_past = datetime(1970, 1, 1) - MICROSECOND
    far_future = datetime(2031, 1, 1)
    return write_tables(
        folder,
        feed_actions=[
            (*[None] * 8, now),
            feed_row(1, now, "like"),
            feed_row(1, at("09 10:00")),
            feed_row(2, at("09 10:00")),
            feed_row(2, at("11 10:00"), "like"),
            feed_row(3, far_past, delay=now - far_past),
            feed_row(4, far_future, post_id=2, delay=now - far_future),
        ],
        message_actions=[
            (None, None, None, now),
            message_row(1, 1, now),
            (7, 8, far_past, now),
        ],
        export_lines=[(1, "feed", None), (2, "other", "x")],
        metric_points=[
            (1, "ctr", now, None),
            (2, "", far_past, -1e12),
            (2, "", far_future, 0.0),
            *((3, "views", at("13 00:00") + n * QUARTER, 0.0) for n in range(800)),
            *(
                (4, "views", at("13 00:07") + n * 11 * MINUTE, n % 11 - 5.0)
                for n in range(900)
            ),
        ],
        incidents=[(1, 3, "views", at("14 00:00"), far_future)],
        send_requests=[(1, "", "", "", None, None, now)],
        mart_history=[(date(1500, 1, 1), "", "", -1, 0, 0, 0, 0, 0)],
    )


def _maybe_null(rng: random.Random, value: object) -> object:
    return None if rng.random() < 0.05 else value


def _random_user(rng: random.Random) -> int | None:
    return _maybe_null(rng, HOT_USER if rng.random() < 1 / 3 else rng.choice(USERS))


def _random_time(rng: random.Random) -> datetime:
    start = rng.choice(
        ["05 08:00", "07 22:00", "13 11:00", "19 22:00", "20 22:00", "21 11:00"]
    )
    return (
        at(start)
        + rng.randrange(16) * QUARTER
        + rng.choice([-1, 0, 0, 1, 61_500_000]) * MICROSECOND
    )


def _random_delay(rng: random.Random) -> timedelta:
    edge_delays = [
        -MICROSECOND,
        -2 * DAY,
        30 * MINUTE,
        30 * MINUTE + MICROSECOND,
        11 * HOUR,
        12 * HOUR,
        9 * DAY,
    ]
    return rng.choice(edge_delays) if rng.random() < 0.2 else rng.randrange(30) * MINUTE


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    duplicates = [
        (*row[:-1], row[-1] + rng.choice([0, 5]) * MINUTE)
        for row in rng.sample(rows, 60)
    ]
    return sorted(rows + duplicates, key=lambda row: row[-1])


def _generate_feed(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(1200):
        user = _random_user(rng)
        attributes = {
            "gender": (user or 0) % 2,
            "age": 18 + (user or 0) % 3,
            "os": "Android",
        }
        if user in (HOT_USER, 5, 6) and rng.random() < 0.5:
            attributes = {
                "gender": rng.choice([0, 1, None]),
                "age": rng.choice([-1, 9, 10, None]),
                "os": rng.choice([*EDGE_CASE_TEXTS, None]),
            }
        source = rng.choice(
            ["ads", "organic"] if (user or 0) % 4 else ["Ads", "", None, "organic"]
        )
        action = _maybe_null(
            rng, rng.choice(["view"] * 5 + ["like"] * 3 + ["View", "like "])
        )
        time, post = _maybe_null(rng, _random_time(rng)), _maybe_null(
            rng, rng.choice([1, 1, 1, *range(16)])
        )
        attributes["source"] = source
        rows.append(
            feed_row(user, time, action, post, delay=_random_delay(rng), **attributes)
        )
    for n, gap in enumerate(
        [DAY - MICROSECOND, DAY, DAY + MICROSECOND, 7 * DAY - MICROSECOND, 7 * DAY]
    ):
        rows += [
            feed_row(50 + n, at("12 09:00")),
            feed_row(50 + n, at("12 09:00") + gap, "like"),
        ]
    rows += [feed_row(100 + n, at("21 13:50"), post_id=n % 2) for n in range(90)]
    rows += [feed_row(60 + day, at(f"{day} 10:00"), "like") for day in (13, 17, 19, 20)]
    rows += [
        feed_row(2, time + n * 11 * HOUR) for time in DST_TRANSITIONS for n in range(3)
    ]
    rows += [feed_row(None, at("15 10:00")), feed_row(3, at("22 12:00"))]
    rows += [feed_row(4, at("22 11:00")), feed_row(7, at("22 10:59:59"))]
    return _with_duplicates(rng, rows)


def _generate_messages(rng: random.Random) -> list[tuple]:
    pairs = [
        (
            sender := _random_user(rng),
            _maybe_null(rng, rng.choice([HOT_USER, (sender or 0) // 2, 9])),
        )
        for _ in range(500)
    ]
    rows = [
        message_row(
            *rng.sample(pair, 2),
            _maybe_null(rng, _random_time(rng)),
            delay=_random_delay(rng),
        )
        for pair in pairs
    ]
    chain = [9, *rng.sample(range(200, 212), 12)]
    rows += [
        message_row(*chain[n : n + 2], at("09 00:00") + min(n, 7) * MICROSECOND)
        for n in range(12)
    ]
    rows += [message_row(a, b, None) for a in range(300, 306) for b in range(a, 306)]
    for n, gap in enumerate([timedelta(0), MICROSECOND, DAY, DAY + MICROSECOND]):
        rows += [message_row(400, 401 + n, at("10 09:00"))]
        rows += [message_row(401 + n, 400, at("10 09:00") + gap)]
    rows += [
        message_row(500, 500),
        message_row(501, None),
        message_row(None, 502, at("17 10:00")),
    ]
    rows += [message_row(2, 3, time) for time in DST_TRANSITIONS]
    rows += [
        message_row(2, 3, at(time)) for time in ("21 13:46", "22 11:15", "22 11:30")
    ]
    return _with_duplicates(rng, rows)


def _generate_export_lines(rng: random.Random) -> list[tuple]:
    numbers = [
        "-0",
        "007",
        "+1",
        " 1",
        "1.0",
        "1e3",
        "",
        "-",
        "٣",
        "1\n",
        "\\N",
        "user_id",
    ]
    numbers += [
        str(n) for n in (2**31 - 1, 2**31, 2**63 - 1, 2**63, -(2**63), -(2**63) - 1)
    ]
    times = [
        "2024-02-29 23:59:59",
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "\\N",
        "",
    ]
    times += [
        "2024-01-01 00:00:60",
        "2024-1-01 00:00:00",
        "2024-01-01T00:00:00",
        "2024-01-01",
    ]
    times += ["2024-01-01 00:00:00 ", "2023-03-12 02:30:00", "1582-10-10 00:00:00"]
    times += ["0000-01-01 00:00:00", "9999-12-31 23:59:59", "2024-01-01 00:00:00\n"]
    actions = ["like", "View", "", "\\N"]
    field_variants_by_log = {
        "feed": [
            numbers,
            numbers,
            actions,
            times,
            numbers,
            numbers,
            EDGE_CASE_TEXTS,
            EDGE_CASE_TEXTS,
        ],
        "message": [numbers, numbers, times],
    }
    valid_fields = {
        "feed": ["1", "2", "view", "2024-01-20 10:00:00", "0", "30", "iOS", "ads"],
        "message": ["1", "2", "2024-01-20 10:00:00"],
    }
    lines = [("Feed", "\t".join(valid_fields["feed"]))]
    for log, field_variants in field_variants_by_log.items():
        valid_line = "\t".join(valid_fields[log])
        lines += [
            (log, line)
            for line in (
                None,
                "",
                valid_line,
                valid_line,
                valid_line + "\t",
                "user_id\tx",
            )
        ]
        for position, variants in enumerate(field_variants):
            before, after = (
                valid_fields[log][:position],
                valid_fields[log][position + 1 :],
            )
            lines += [(log, "\t".join([*before, text, *after])) for text in variants]
        lines += [(log, "\t".join(map(rng.choice, field_variants))) for _ in range(40)]
    rng.shuffle(lines)
    return [(n, *line) for n, line in enumerate(lines)]


def _generate_metric_points(rng: random.Random) -> list[tuple]:
    rows = []
    for app, metric in [(1, "views"), (1, "ctr"), (2, "CTR"), (2, "likes")]:
        for n in range(13 * 96 + 60):
            if rng.random() < 0.3 or 500 < n < 560:
                continue
            level = (100 + 20 * math.sin(n * math.tau / 96)) * (
                1 + (n > 400) + app * (n > 900)
            )
            value = round(rng.gauss(level, 3) * rng.choice([1] * 40 + [0, 0.3, 2, 4]))
            value = value / 1000 if metric == "ctr" else value
            value = rng.choice([value] * 100 + [None, math.nan, math.inf, -math.inf])
            rows.append((app, metric, at("08 00:00") + n * QUARTER, value))
    rows += [(3, "ctr", at("14 00:00") + n * QUARTER, 0.1) for n in range(200)]
    sparse_values = [99.0] + [10.0, 9.0] * 7
    rows += [
        (3, "views", at("21 13:45") - n * n * DAY, value)
        for n, value in enumerate(sparse_values)
    ]
    rows += [
        (4, "views", DST_TRANSITIONS[0] + n * QUARTER, float(n**3))
        for n in range(-4, 5)
    ]
    rows += [(5, "views", at("21 13:45"), None), (6, "views", at("21 14:00"), 1.0)]
    rows += [
        (7, "views", at("10 05:00") + n * DAY, 3.0 ** max(n - 30, 0)) for n in range(36)
    ]
    rows += rng.sample(rows, 100)
    rng.shuffle(rows)
    return rows


def _generate_incidents(rng: random.Random) -> list[tuple]:
    rows = [
        (-1, 3, "views", at("21 13:45"), datetime.max),
        (-2, 9, "x", at("01 00:00"), None),
    ]
    for n in range(150):
        start = at("08 00:00") + rng.randrange(1300) * QUARTER
        end = _maybe_null(rng, start + rng.choice([-4, 0, 2, 9, 120]) * QUARTER)
        rows.append(
            (n, *rng.choice([(1, "views"), (1, "ctr"), (2, "likes")]), start, end)
        )
    return rows


def _generate_send_requests(rng: random.Random) -> list[tuple]:
    return [
        (
            request_id,
            rng.choice(["feed_report", "Feed_report "]),
            rng.choice(["2024-01-15", "2024-01-15 11:00", ""]),
            rng.choice(EDGE_CASE_TEXTS),
            rng.choice([None, "", " ", "Ops"]),
            rng.choice([None, *EDGE_CASE_TEXTS]),
            at("15 11:02") + rng.choice([-1, 0, 0, 1]) * MICROSECOND,
        )
        for request_id in rng.sample(range(-50, 500), 200)
    ]


def _generate_mart_history(rng: random.Random) -> list[tuple]:
    days = [date(2023, 10, 17), date(2024, 1, 20), date(2024, 1, 21)]
    return [
        (
            rng.choice(days),
            rng.choice(["os", "OS"]),
            rng.choice([*EDGE_CASE_TEXTS, "ios "]),
            *(rng.choice([0, 0, 0, 0, 1, 2**63 - 1]) for _ in range(6)),
        )
        for _ in range(200)
    ]
