"""DuckDB common table expressions and SQL fragments shared by the query modules."""

from holdshort.sources.schemas import FLIGHT_SCHEMA

_IS_VALID_DATE = """
    regexp_full_match(flightdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_cast(flightdate AS DATE) >= DATE '0001-01-01'
"""
FLIGHT_DATE = f"CASE WHEN {_IS_VALID_DATE} THEN try_cast(flightdate AS DATE) END"

HAS_HOUR = "regexp_full_match(left(deptime, 2), '[0-9]+')"

IS_COMPLETED = """
    cancelled = 0 AND deptime <> '' AND arrtime <> ''
    AND depdelayminutes IS NOT NULL AND arrdelayminutes IS NOT NULL
"""

DERIVED_COLUMNS = """
    CASE WHEN deptime = '2400' THEN 0 ELSE try_cast(left(deptime, 2) AS INT) END AS dep_hour,
    isodow(try_cast(flightdate AS DATE))::INT AS day_of_week,
    origin || dest AS route
"""

IS_CLEAN = f"{FLIGHT_DATE} IS NOT NULL AND {IS_COMPLETED} AND {HAS_HOUR}"

CLEAN_FLIGHTS_CTE = (
    f"clean AS (SELECT *, {DERIVED_COLUMNS} FROM flights WHERE {IS_CLEAN})"
)

CLEAN_UPDATES_CTE = (
    f"updates AS (SELECT *, {DERIVED_COLUMNS} FROM flight_updates WHERE {IS_CLEAN})"
)

SILVER_COLUMNS = """
    flightdate, flight_number_marketing_airline, arrdelayminutes, depdelayminutes, distance,
    dep_hour, day_of_week, route, year, origin, marketing_airline_network
"""

FEATURE_COLUMNS = """
    arrdelayminutes, distance, dep_hour, day_of_week, flight_number_marketing_airline, origin,
    (arrdelayminutes >= 15)::INT AS is_delayed
"""

MEAN_DELAYS = (
    "avg(arrdelayminutes) AS avg_arr_delay, avg(depdelayminutes) AS avg_dep_delay"
)

# Silver after merging all updates in one batch on flight date and flight number.
MERGED_CTE = f"""
{CLEAN_FLIGHTS_CTE}, {CLEAN_UPDATES_CTE},
merged AS (
    SELECT {SILVER_COLUMNS} FROM clean
    UNION ALL
    SELECT {SILVER_COLUMNS}
    FROM updates ANTI JOIN clean USING (flightdate, flight_number_marketing_airline)
)
"""

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'

# Parse each data line into a list `f` of 20 unquoted fields, or null if the line is malformed.
CSV_FIELDS_CTE = f"""
fields AS (
    SELECT file_name, line,
        CASE WHEN regexp_full_match(line || ',', '(?:{_FIELD_PATTERN},){{20}}') THEN [
            nullif(if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw), '')
            FOR raw IN regexp_extract_all(line || ',', '{_FIELD_PATTERN},', 1)
        ] END AS f
    FROM flight_csv_lines
    WHERE trim(line, ' ') <> '' AND NOT starts_with(line, 'Year,')
)
"""

_RECORDS_CTE = f"""
typed AS (
    SELECT *, try_cast(f[1] AS INT) AS year, f[2] AS flightdate,
        f[3] AS marketing_airline_network,
        try_cast(f[4] AS BIGINT) AS flight_number_marketing_airline, f[5] AS tail_number,
        f[6] AS origin, f[7] AS origincityname, f[8] AS dest, f[9] AS destcityname,
        f[10] AS crsdeptime, f[11] AS deptime, try_cast(f[12] AS DOUBLE) AS depdelayminutes,
        f[13] AS crsarrtime, f[14] AS arrtime, try_cast(f[15] AS DOUBLE) AS arrdelayminutes,
        try_cast(f[16] AS DOUBLE) AS cancelled, f[17] AS remarks,
        try_cast(f[18] AS DOUBLE) AS diverted, try_cast(f[19] AS DOUBLE) AS airtime,
        try_cast(f[20] AS DOUBLE) AS distance
    FROM fields
),
checked AS (
    SELECT *, {FLIGHT_DATE} AS date,
        CASE
            WHEN f IS NULL THEN 'field_count'
            WHEN list_bool_or([NOT regexp_full_match(f[i], '-?[0-9]+') FOR i IN [1, 4]])
                OR (f[1] IS NOT NULL AND year IS NULL)
                OR (f[4] IS NOT NULL AND flight_number_marketing_airline IS NULL)
                OR list_bool_or([
                    NOT regexp_full_match(f[i], '-?[0-9]+([.][0-9]+)?')
                    FOR i IN [12, 15, 16, 18, 19, 20]
                ]) THEN 'bad_number'
            WHEN flightdate IS NULL THEN 'missing_date'
            WHEN {FLIGHT_DATE} IS NULL THEN 'bad_date'
        END AS reason
    FROM typed
),
records AS (SELECT * EXCLUDE (file_name, line, f, reason) FROM checked WHERE reason IS NULL)
"""

CSV_RECORDS_CTE = f"{CSV_FIELDS_CTE}, {_RECORDS_CTE}"

# Equivalent of CSV_RECORDS_CTE for the wide export. Each row also includes its source file, the
# header's column names and all field values as strings.
WIDE_CSV_RECORDS_CTE = f"""
lists AS (
    SELECT *,
        CASE WHEN regexp_full_match(line || ',', '(?:{_FIELD_PATTERN},)*') THEN [
            nullif(if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw), '')
            FOR raw IN regexp_extract_all(line || ',', '{_FIELD_PATTERN},', 1)
        ] END AS texts
    FROM flight_wide_csv_lines
),
headers AS (SELECT file_name, [lower(it) FOR it IN texts] AS names FROM lists WHERE line_no = 1),
fields AS (
    SELECT file_name, line, file_name AS source_file, line_no, names, texts,
        CASE WHEN len(texts) = len(names) THEN
            [texts[list_position(names, name)] FOR name IN {FLIGHT_SCHEMA.names}]
        END AS f
    FROM lists JOIN headers USING (file_name) WHERE line_no > 1
),
{_RECORDS_CTE}
"""

# Logged model scores joined to actual flight outcomes.
PAIRS_CTE = """
pairs AS (
    SELECT model, task, score, flightdate, arrdelayminutes,
        arrdelayminutes >= 15 AS delayed, score > 0.5 AS predicted
    FROM model_scores JOIN flights USING (record_id)
    WHERE score IS NOT NULL AND arrdelayminutes IS NOT NULL
)
"""

CONFUSION_CTE = f"""
{PAIRS_CTE},
counts AS (
    SELECT model,
        count(*) FILTER (delayed AND predicted) AS tp,
        count(*) FILTER (NOT delayed AND predicted) AS fp,
        count(*) FILTER (delayed AND NOT predicted) AS fn,
        count(*) FILTER (NOT delayed AND NOT predicted) AS tn
    FROM pairs WHERE task = 'cls' GROUP BY model
),
confusion AS (
    SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy,
        coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
        coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
        coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
    FROM counts
)
"""

# Margins (raw predictions) of the saved linear models for each scorable flight.
MARGINS_CTE = f"""
scorable AS (
    SELECT *, {DERIVED_COLUMNS} FROM flights
    WHERE {FLIGHT_DATE} IS NOT NULL AND {HAS_HOUR}
        AND distance IS NOT NULL AND flight_number_marketing_airline IS NOT NULL
),
inputs AS (
    SELECT record_id,
        unnest(['intercept', 'origin=' || origin, 'distance', 'flight_number_marketing_airline',
            'dep_hour', 'day_of_week']) AS feature,
        unnest([NULL, NULL, distance, flight_number_marketing_airline, dep_hour, day_of_week]) AS x
    FROM scorable
),
terms AS (
    SELECT record_id, model, feature, weight * coalesce((x - center) / spread, 1) AS term
    FROM inputs LEFT JOIN model_weights USING (feature)
),
margins AS (
    SELECT record_id,
        coalesce(sum(term) FILTER (model = 'logreg'), 0) AS log_odds,
        coalesce(sum(term) FILTER (model = 'ridge'), 0) AS predicted_minutes,
        count(*) FILTER (model = 'logreg' AND feature LIKE 'origin=%') > 0 AS known_origin
    FROM terms GROUP BY record_id
)
"""
