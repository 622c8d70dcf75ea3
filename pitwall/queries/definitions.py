"""DuckDB SQL fragments shared by the reference queries.

They are handwritten rather than derived from `pitwall.schema`, so they also verify it independently.
"""

IS_CLEAN_LAP = """(laptime_ms > 0
    AND coalesce(rtrim(lap_info, ' ') NOT IN ('DNF', 'RET', 'DSQ', 'PIT'), true))"""
SPLIT_RESIDUAL = "(laptime_ms - split1_ms - split2_ms - split3_ms)"
HAS_BAD_SPLITS = f"coalesce(abs({SPLIT_RESIDUAL}) > 6, false)"
STATUS_LIST = "('DNF', 'RET', 'DSQ', 'PIT', 'Q1', 'Q2', 'Q3')"
LAP_KEY = "id_driver, id_track, id_car, date_time"
DRIVER_TRACK_CAR_KEY = "id_driver, id_track, id_car"
RACE_KEY = "id_track, start_time, end_time"


def substitute_tables(statement: str, **tables: str) -> str:
    """Wrap a statement in CTEs that shadow the named tables with their replacements."""
    alias_ctes = ", ".join(
        f"{name} AS (FROM {replacement})" for name, replacement in tables.items()
    )
    return f"WITH {alias_ctes} FROM ({statement})"


def clock_time_sql(millis: str) -> str:
    """Build SQL to format milliseconds as a time of day, rounding the last digit to 0, 3, 7 or 10."""
    millis_of_day = f"((({millis}) % 86400000 + 86400000) % 86400000)::BIGINT"
    rounded = f"{millis_of_day} // 10 * 10 + [0, 0, 3, 3, 3, 7, 7, 7, 7, 10][{millis_of_day} % 10 + 1]"
    return (
        f"strftime(TIMESTAMP '2000-01-01' + to_milliseconds({rounded}), '%H:%M:%S.%g')"
    )


def gap_ms(end_ts: str, start_ts: str) -> str:
    def to_millis(timestamp: str) -> str:
        return f"(epoch_us({timestamp}) - epoch_us(TIMESTAMP '0001-01-01')) // 1000"

    return f"({to_millis(end_ts)} - {to_millis(start_ts)})"


def percent(numerator: str, denominator: str) -> str:
    thousandths = f"(100000 * ({numerator}) // nullif({denominator}, 0))"
    return f"((({thousandths} + 5) // 10)::BIGINT * 0.01)::DECIMAL(15, 2)"


_TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,7})? *"


def _parse_duration_sql(column: str) -> str:
    return f"""CASE WHEN regexp_full_match({column}, '{_TIME_PATTERN}')
        THEN epoch_ms(TRY_CAST('1970-01-01 ' || {column}[:12] AS TIMESTAMP)) END AS {column}_ms"""


def _setting(column: str) -> str:
    return f"""CASE WHEN regexp_full_match({column}, '[0-9]+ *')
        THEN TRY_CAST({column} AS UTINYINT)::SMALLINT END AS {column}"""


# `feed`: deduplicated feed rows cast to their target types, with the raw row in `sent`.
FEED_CTE = rf"""feed AS (
    SELECT sent, seq, batch_id, received_at, id_driver, id_track, id_car,
        CASE WHEN regexp_full_match(date_time, '\d\d\d\d-\d\d-\d\d[ T]{_TIME_PATTERN}')
            AND date_time NOT LIKE '0000%' THEN TRY_CAST(date_time[:26] AS TIMESTAMP) END AS date_time,
        {_parse_duration_sql("laptime")}, {_parse_duration_sql("split1")}, {_parse_duration_sql("split2")}, {_parse_duration_sql("split3")},
        {_setting("abs_setting")}, {_setting("traction_control_setting")},
        CASE WHEN lower(rtrim(esp, ' ')) IN ('1', 'true') THEN true
             WHEN lower(rtrim(esp, ' ')) IN ('0', 'false') THEN false END AS esp,
        CASE WHEN length(rtrim(lap_info, ' ')) <= 3 THEN rtrim(lap_info, ' ') END AS lap_info
    FROM (SELECT DISTINCT * FROM lap_feed) AS sent)"""

# `screened`: `feed` plus `fault`, which holds the first failed validation rule and its column.
VALIDATED_FEED_CTE = f"""{FEED_CTE},
screened AS (
    SELECT *, CASE
        WHEN sent.date_time IS NOT NULL AND date_time IS NULL THEN ['type', 'date_time']
        WHEN sent.laptime IS NOT NULL AND laptime_ms IS NULL THEN ['type', 'laptime']
        WHEN sent.split1 IS NOT NULL AND split1_ms IS NULL THEN ['type', 'split1']
        WHEN sent.split2 IS NOT NULL AND split2_ms IS NULL THEN ['type', 'split2']
        WHEN sent.split3 IS NOT NULL AND split3_ms IS NULL THEN ['type', 'split3']
        WHEN sent.abs_setting IS NOT NULL AND abs_setting IS NULL THEN ['type', 'abs_setting']
        WHEN sent.traction_control_setting IS NOT NULL AND traction_control_setting IS NULL
            THEN ['type', 'traction_control_setting']
        WHEN sent.esp IS NOT NULL AND esp IS NULL THEN ['type', 'esp']
        WHEN sent.lap_info IS NOT NULL AND lap_info IS NULL THEN ['type', 'lap_info']
        WHEN id_driver IS NULL THEN ['required', 'id_driver']
        WHEN id_track IS NULL THEN ['required', 'id_track']
        WHEN id_car IS NULL THEN ['required', 'id_car']
        WHEN date_time IS NULL THEN ['required', 'date_time']
        WHEN laptime_ms IS NULL THEN ['required', 'laptime']
        WHEN abs_setting = 0 THEN ['positive', 'abs_setting']
        WHEN traction_control_setting = 0 THEN ['positive', 'traction_control_setting']
        WHEN lap_info NOT IN {STATUS_LIST} THEN ['code', 'lap_info']
        WHEN id_driver NOT IN (SELECT id_driver FROM driver) THEN ['reference', 'id_driver']
        WHEN id_track NOT IN (SELECT id_track FROM track) THEN ['reference', 'id_track']
        WHEN id_car NOT IN (SELECT id_car FROM car) THEN ['reference', 'id_car']
        END AS fault
    FROM feed)"""


def new_laps(order_by: str = "seq") -> str:
    """Build the `new_laps` CTE: `screened` rows to insert, with ids assigned and the sector check applied."""
    return f"""{VALIDATED_FEED_CTE},
    new_laps AS (
        SELECT (SELECT coalesce(max(id_lap), 0) FROM lap) + row_number() OVER (ORDER BY {order_by})
                AS id_lap,
            * REPLACE (if({HAS_BAD_SPLITS}, 'DSQ', lap_info) AS lap_info)
        FROM (SELECT * FROM screened ANTI JOIN lap USING ({LAP_KEY}) WHERE fault IS NULL
              QUALIFY row_number() OVER (PARTITION BY {LAP_KEY} ORDER BY {order_by}) = 1))"""


# `inserts`: deduplicated catalog inserts.
CATALOG_INSERTS_CTE = """inserts AS (
    SELECT DISTINCT * FROM catalog_change
    WHERE verb = 'insert' AND entity IN
        ('team', 'nationality', 'driver', 'manufacturer', 'track', 'car_engine', 'car'))"""

# `rulings`: deduplicated rulings. `deciding`: the latest valid ruling for each matched lap.
RULINGS_CTE = f"""rulings AS (
    SELECT *, coalesce(code IN {STATUS_LIST}, true) AS valid
    FROM (SELECT DISTINCT *, if(info_given, rtrim(info, ' '), 'DSQ') AS code FROM lap_ruling)),
covering AS (
    SELECT l.*, r.seq, r.code, r.valid
    FROM lap l JOIN rulings r
        ON l.id_driver = r.id_driver AND l.date_time BETWEEN r.start_time AND r.end_time),
deciding AS (
    SELECT * FROM covering WHERE valid
    QUALIFY row_number() OVER (PARTITION BY id_lap ORDER BY seq DESC) = 1)"""

# `race_laps`: the laps of each race's entrants. `results`: one row per race and entrant.
RACE_RESULTS_CTE = f"""race_laps AS (
    SELECT e.start_time, e.end_time, l.*
    FROM (SELECT DISTINCT t.id_track, start_time, end_time, id_driver
          FROM lookup_call c JOIN track t ON rtrim(c.track_name, ' ') = rtrim(t.track_name, ' ')
          WHERE kind = 'race_length') e
    JOIN lap l ON l.id_driver = e.id_driver AND l.id_track = e.id_track
        AND l.date_time BETWEEN e.start_time AND e.end_time
    QUALIFY count(DISTINCT l.id_driver) OVER (PARTITION BY l.id_track, start_time, end_time) >= 2),
results AS (
    SELECT *, rank() OVER (PARTITION BY {RACE_KEY} ORDER BY n_laps DESC, total_ms) AS race_position
    FROM (SELECT {RACE_KEY}, id_driver,
              count(*) FILTER (coalesce(rtrim(lap_info, ' '), '') NOT IN ('DNF', 'RET', 'DSQ'))
                  AS n_laps,
              sum(laptime_ms)::BIGINT AS total_ms
          FROM race_laps GROUP BY ALL))"""

# `matches`: one row per car search and matching car.
CAR_MATCHES_CTE = """matches AS (
    SELECT DISTINCT s.seq, c.id_car
    FROM car c JOIN car_engine e USING (id_engine)
    JOIN lookup_call s ON s.kind = 'car_search'
        AND rtrim(s.drivetrain, ' ') = rtrim(c.drivetrain, ' ')
        AND rtrim(s.engine_type, ' ') = rtrim(e.engine_type, ' ')
        AND s.turbo = e.turbo AND s.displacement = e.displacement
    WHERE c.curb_weight BETWEEN coalesce(s.min_weight, 0) AND coalesce(s.max_weight, 100000)
        AND e.bhp BETWEEN coalesce(s.min_bhp, 0) AND coalesce(s.max_bhp, 30000))"""
