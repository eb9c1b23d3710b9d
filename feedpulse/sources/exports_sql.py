"""Export line validation in DuckDB SQL, shared by the ingest jobs' queries."""

_TIME_FORMAT = "'%Y-%m-%d %H:%M:%S'"


def parsed_lines_sql(log_name: str, extra_checks: str = "", **columns: str) -> str:
    """Build a query for each line's status and typed fields; ``columns`` maps names to types."""
    raw_fields = ", ".join(
        rf"nullif(fields[{n}], '\N') AS {name}"
        for n, name in enumerate(columns, start=1)
    )
    has_bad_number = " OR ".join(
        f"""{name} IS NOT NULL
            AND (NOT regexp_full_match({name}, '-?[0-9]+') OR try_cast({name} AS {dtype}) IS NULL)"""
        for name, dtype in columns.items()
        if dtype.endswith("INT")
    )
    typed_fields = ", ".join(
        f"if(status = 'ok', try_cast({name} AS {dtype}), NULL) AS {name}"
        for name, dtype in columns.items()
    )
    return f"""
        SELECT line_id, CASE
            WHEN line IS NULL OR len(fields) != {len(columns)} THEN 'bad_shape'
            WHEN user_id = 'user_id' THEN 'header'
            WHEN {has_bad_number} THEN 'bad_number'
            WHEN time IS NULL OR time < '0001' OR time IS DISTINCT FROM
                 strftime(try_strptime(time, {_TIME_FORMAT}), {_TIME_FORMAT}) THEN 'bad_time'
            WHEN user_id IS NULL THEN 'no_user' {extra_checks} ELSE 'ok' END AS status, {typed_fields}
        FROM (SELECT *, string_split(line, chr(9)) AS fields, {raw_fields}
              FROM export_lines WHERE log_name = '{log_name}')"""
