"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant runs over views named ``song_files``, ``listen_events`` and
``load_runs`` and is used by the tests as an independent statement of a
job's result. Times are epoch milliseconds read as UTC; DuckDB's Sunday is
day 0 of the week, so weekdays add 1.
"""

from __future__ import annotations

# Catalogue files as of the latest delivery, parsed and type-checked: a field
# passes when absent, JSON null, or of its declared JSON type.
_CATALOGUE_CTES = """
latest AS (
    SELECT DISTINCT path, delivered_at, body FROM song_files
    QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY path)
),
{parsed}
"""

_PARSED_CTE = """
parsed AS (
    SELECT path, delivered_at, body,
        coalesce(json_valid(body), false)
        AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
        AND CASE WHEN json_valid(body) THEN
            coalesce(json_type(body, '$.num_songs') IN ('NULL', 'BIGINT', 'UBIGINT'), true)
            AND coalesce(json_type(body, '$.artist_id') IN ('NULL', 'VARCHAR'), true)
            AND coalesce(json_type(body, '$.artist_latitude') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'), true)
            AND coalesce(json_type(body, '$.artist_longitude') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'), true)
            AND coalesce(json_type(body, '$.artist_location') IN ('NULL', 'VARCHAR'), true)
            AND coalesce(json_type(body, '$.artist_name') IN ('NULL', 'VARCHAR'), true)
            AND coalesce(json_type(body, '$.song_id') IN ('NULL', 'VARCHAR'), true)
            AND coalesce(json_type(body, '$.title') IN ('NULL', 'VARCHAR'), true)
            AND coalesce(json_type(body, '$.duration') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'), true)
            AND coalesce(json_type(body, '$.year') IN ('NULL', 'BIGINT', 'UBIGINT'), true)
        ELSE false END AS ok
    FROM {source}
),
records AS (
    SELECT path, delivered_at,
        CAST(body->>'$.num_songs' AS BIGINT) AS num_songs,
        body->>'$.artist_id' AS artist_id,
        CAST(body->>'$.artist_latitude' AS DOUBLE) AS artist_latitude,
        CAST(body->>'$.artist_longitude' AS DOUBLE) AS artist_longitude,
        body->>'$.artist_location' AS artist_location,
        body->>'$.artist_name' AS artist_name,
        body->>'$.song_id' AS song_id,
        body->>'$.title' AS title,
        CAST(body->>'$.duration' AS DOUBLE) AS duration,
        CAST(body->>'$.year' AS BIGINT) AS year
    FROM parsed WHERE ok
)
"""

_LATEST_RECORDS = "WITH " + _CATALOGUE_CTES.format(parsed=_PARSED_CTE.format(source="latest"))
_ALL_RECORDS = "WITH " + _PARSED_CTE.format(
    source="(SELECT DISTINCT path, delivered_at, body FROM song_files)"
)

# Plays with text start time and calendar parts.
_PLAYS = """
plays AS (
    SELECT *, epoch_ms(ts) AS t FROM listen_events WHERE page = 'NextSong'
),
distinct_plays AS (
    SELECT DISTINCT artist, auth, firstName, gender, itemInSession, lastName, length, level,
        location, method, page, registration, sessionId, song, status, ts, userAgent, userId,
        epoch_ms(ts) AS t
    FROM listen_events WHERE page = 'NextSong'
)
"""

_EVENT_KEY = """(userId || '-' || artist || '-' || CAST(CAST(trunc(registration) AS BIGINT) AS VARCHAR)
    || '-' || CAST(sessionId AS VARCHAR) || '-' || firstName || '-' || lastName || '-' || auth
    || '-' || CAST(ts AS VARCHAR))"""

_EVENT_FIELDS = """artist, auth, firstName, gender, itemInSession, lastName, length, level, location,
    method, page, registration, sessionId, song, status, ts, userAgent, userId"""

SONG_RECORDS_SQL = _LATEST_RECORDS + "SELECT * FROM records"

SONG_FILE_REJECTS_SQL = _LATEST_RECORDS + "SELECT path, delivered_at, body FROM parsed WHERE NOT ok"

SONG_SUBSET_SQL = _LATEST_RECORDS + "SELECT * FROM records WHERE starts_with(path, 'A/A/A/')"

ARTISTS_TABLE_SQL = _LATEST_RECORDS + """
SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM records
"""

SONGS_TABLE_SQL = _LATEST_RECORDS + "SELECT DISTINCT song_id, title, artist_id, year, duration FROM records"

SONGS_BY_YEAR_ARTIST_SQL = _LATEST_RECORDS + """
SELECT year, artist_id, count(*) AS rows
FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM records)
GROUP BY year, artist_id
"""

LOG_TABLE_SQL = f"""
SELECT {_EVENT_FIELDS}, strftime(epoch_ms(ts), '%Y-%m-%d %H:%M:%S') AS start_time
FROM listen_events WHERE page = 'NextSong'
"""

USERS_TABLE_SQL = """
SELECT DISTINCT userId, firstName, lastName, gender, level FROM listen_events WHERE page = 'NextSong'
"""

_TIME_ROWS = """
SELECT DISTINCT ts,
    strftime(epoch_ms(ts), '%Y-%m-%d %H:%M:%S') AS start_time,
    CAST(year(epoch_ms(ts)) AS INTEGER) AS year,
    CAST(month(epoch_ms(ts)) AS INTEGER) AS month,
    CAST(weekofyear(epoch_ms(ts)) AS INTEGER) AS week,
    CAST(dayofweek(epoch_ms(ts)) + 1 AS INTEGER) AS weekday,
    CAST(dayofyear(epoch_ms(ts)) AS INTEGER) AS day,
    CAST(hour(epoch_ms(ts)) AS INTEGER) AS hour
FROM listen_events WHERE page = 'NextSong' {where}
"""

TIME_TABLE_SQL = _TIME_ROWS.format(where="")

TIME_PARTITIONS_SQL = f"""
SELECT year, month, count(*) AS rows FROM ({TIME_TABLE_SQL}) GROUP BY year, month
"""

EVENT_KEYS_SQL = f"""
SELECT sessionId, itemInSession, ts, {_EVENT_KEY} AS event_key
FROM listen_events WHERE page = 'NextSong'
"""

LATE_EVENTS_SQL = """
SELECT log_date, CAST(epoch_ms(ts) AS DATE) AS event_date,
    CAST(log_date - CAST(epoch_ms(ts) AS DATE) AS INTEGER) AS days_late,
    sessionId, itemInSession, ts, page, userId
FROM listen_events WHERE log_date > CAST(epoch_ms(ts) AS DATE)
"""

DUPLICATE_EVENTS_SQL = f"""
SELECT sessionId, itemInSession, ts, page, userId,
    count(*) AS copies, count(DISTINCT log_date) AS files, min(log_date) AS first_log_date
FROM listen_events
GROUP BY {_EVENT_FIELDS}
HAVING count(*) >= 2
"""

UNLOADED_FILES_SQL = """
SELECT log_date, count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM listen_events e
WHERE NOT EXISTS (SELECT 1 FROM load_runs r WHERE e.log_date BETWEEN r.log_from AND r.log_to)
GROUP BY log_date
"""

PLAYS_BY_HOUR_WEEKDAY_SQL = "WITH " + _PLAYS + """
SELECT CAST(dayofweek(t) + 1 AS INTEGER) AS weekday, CAST(hour(t) AS INTEGER) AS hour, count(*) AS plays
FROM distinct_plays GROUP BY 1, 2
"""

PLAYS_BY_LEVEL_SQL = "WITH " + _PLAYS + """
SELECT CAST(t AS DATE) AS day, level, count(*) AS plays,
    count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS users
FROM distinct_plays GROUP BY 1, 2
"""

TOP_TRACKS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY plays DESC, artist NULLS FIRST, song NULLS FIRST) AS INTEGER) AS rank,
    artist, song, CAST(plays AS DOUBLE) AS plays
FROM (SELECT artist, song, count(*) AS plays FROM listen_events WHERE page = 'NextSong' GROUP BY artist, song)
QUALIFY rank <= 10
"""

SESSION_SUMMARY_SQL = "WITH " + _PLAYS + """
SELECT userId, sessionId, count(*) AS plays,
    count(DISTINCT concat(coalesce('=' || artist, '-'), chr(1), coalesce('=' || song, '-'))) AS tracks,
    min(ts) AS first_ts, max(ts) AS last_ts,
    CAST(trunc((max(ts) - min(ts)) / 1000) AS BIGINT) AS span_seconds,
    arg_max(level, (ts, itemInSession, level)) AS level
FROM distinct_plays GROUP BY userId, sessionId
"""

TOP_ARTISTS_SQL = "WITH " + _PLAYS + """
SELECT CAST(row_number() OVER (ORDER BY plays DESC, artist) AS INTEGER) AS rank, artist, plays, listeners
FROM (
    SELECT artist, count(*) AS plays, count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners
    FROM distinct_plays WHERE artist IS NOT NULL GROUP BY artist
)
QUALIFY rank <= 20
"""

_TOGETHER = """
played AS (
    SELECT DISTINCT userId, sessionId, artist, song FROM listen_events
    WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL AND userId <> ''
),
together AS (
    SELECT a.artist, a.song, b.artist AS other_artist, b.song AS other_song, count(*) AS sessions,
        CAST(row_number() OVER (PARTITION BY a.artist, a.song ORDER BY count(*) DESC, b.artist, b.song) AS INTEGER) AS rank
    FROM played a JOIN played b ON a.userId = b.userId AND a.sessionId = b.sessionId
    WHERE a.artist <> b.artist OR a.song <> b.song
    GROUP BY a.artist, a.song, b.artist, b.song
    QUALIFY rank <= 10
)
"""

SONGS_PLAYED_TOGETHER_SQL = "WITH " + _TOGETHER + """
SELECT artist, song, rank, other_artist, other_song, sessions FROM together
"""

RECOMMEND_TRACKS_SQL = "WITH " + _TOGETHER + """
, known AS (SELECT DISTINCT userId, artist, song FROM played),
scores AS (
    SELECT userId, other_artist AS artist, other_song AS song, CAST(sum(sessions) AS BIGINT) AS score
    FROM known JOIN together USING (artist, song) GROUP BY ALL
)
SELECT userId, CAST(row_number() OVER (PARTITION BY userId ORDER BY score DESC, artist, song) AS INTEGER) AS rank,
    artist, song, score
FROM scores ANTI JOIN known USING (userId, artist, song)
QUALIFY rank <= 10
"""

TOP_SONGS_PER_MONTH_SQL = _LATEST_RECORDS + ", " + _PLAYS + """
, songs AS (SELECT DISTINCT title, duration, song_id FROM records WHERE song_id IS NOT NULL)
SELECT year, month, CAST(rank AS INTEGER) AS rank, song_id, plays FROM (
    SELECT year, month, song_id, plays,
        row_number() OVER (PARTITION BY year, month ORDER BY plays DESC, song_id) AS rank
    FROM (
        SELECT CAST(year(p.t) AS INTEGER) AS year, CAST(month(p.t) AS INTEGER) AS month,
            s.song_id, count(*) AS plays
        FROM distinct_plays p JOIN songs s ON p.song = s.title AND p.length = s.duration
        GROUP BY 1, 2, 3
    )
)
WHERE rank <= 10
"""

AMBIGUOUS_SONG_MATCHES_SQL = _LATEST_RECORDS + """
, pairs AS (
    SELECT song, length, count(*) AS plays FROM listen_events
    WHERE page = 'NextSong' AND song IS NOT NULL AND length IS NOT NULL GROUP BY song, length
),
candidates AS (
    SELECT title, duration,
        count(DISTINCT song_id) + max(CASE WHEN song_id IS NULL THEN 1 ELSE 0 END) AS candidates
    FROM records GROUP BY title, duration
)
SELECT p.song, p.length, CAST(c.candidates AS BIGINT) AS candidates, p.plays
FROM pairs p JOIN candidates c ON p.song = c.title AND p.length = c.duration
WHERE c.candidates >= 2
"""

UNMATCHED_PLAYS_SQL = _ALL_RECORDS + """
SELECT artist, song, length, count(*) AS plays,
    count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS users
FROM listen_events p
WHERE page = 'NextSong'
  AND NOT EXISTS (SELECT 1 FROM records r WHERE r.title = p.song AND r.duration = p.length)
GROUP BY artist, song, length
"""

QUARANTINED_PLAYS_SQL = f"""
WITH run AS (SELECT * FROM load_runs ORDER BY run_id DESC LIMIT 1),
staged AS (
    SELECT DISTINCT {_EVENT_FIELDS}
    FROM listen_events, run
    WHERE page = 'NextSong' AND log_date BETWEEN run.log_from AND run.log_to
)
SELECT {_EVENT_KEY} AS event_key, sessionId, itemInSession, ts, userId, artist, status,
    userId IS NULL AS null_user, artist IS NULL AS null_artist,
    coalesce(status <> 200, false) AS bad_status
FROM staged
WHERE userId IS NULL OR artist IS NULL OR coalesce(status <> 200, false)
"""

REPEATED_KEYS_SQL = _LATEST_RECORDS + f"""
, staged_log AS (
    SELECT DISTINCT {_EVENT_FIELDS} FROM listen_events WHERE page = 'NextSong'
)
SELECT 'songs' AS table_name, song_id AS key_value, count(*) AS rows
FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM records)
WHERE song_id IS NOT NULL GROUP BY song_id HAVING count(*) > 1
UNION ALL
SELECT 'artists', artist_id, count(*)
FROM (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM records)
WHERE artist_id IS NOT NULL GROUP BY artist_id HAVING count(*) > 1
UNION ALL
SELECT 'user', userId, count(*)
FROM (SELECT DISTINCT userId, firstName, lastName, gender, level FROM listen_events WHERE page = 'NextSong')
WHERE userId IS NOT NULL GROUP BY userId HAVING count(*) > 1
UNION ALL
SELECT 'log_data', k, count(*) FROM (SELECT {_EVENT_KEY} AS k FROM staged_log)
WHERE k IS NOT NULL GROUP BY k HAVING count(*) > 1
"""

DIM_TIME_LAST_RUN_SQL = """
WITH run AS (SELECT * FROM load_runs ORDER BY run_id DESC LIMIT 1)
SELECT DISTINCT ts,
    strftime(epoch_ms(ts), '%Y-%m-%d %H:%M:%S') AS start_time,
    CAST(weekofyear(epoch_ms(ts)) AS BIGINT) AS week,
    CAST(dayofweek(epoch_ms(ts)) + 1 AS BIGINT) AS weekday,
    CAST(dayofyear(epoch_ms(ts)) AS BIGINT) AS day,
    CAST(hour(epoch_ms(ts)) AS BIGINT) AS hour,
    run.run_ts AS inserted_date,
    ts IS NULL AS is_quarantined
FROM listen_events, run
WHERE page = 'NextSong' AND log_date BETWEEN run.log_from AND run.log_to
"""

SONGPLAYS_WIDE_SQL = _LATEST_RECORDS + f"""
, times AS ({TIME_TABLE_SQL})
SELECT DISTINCT p.ts, t.year, t.month, p.userId AS user_id, p.level, r.song_id, r.artist_id,
    p.sessionId AS session_id, r.artist_location, p.userAgent AS user_agent
FROM listen_events p
JOIN records r ON r.artist_name = p.artist AND r.title = p.song AND r.duration = p.length
JOIN times t ON t.ts = p.ts
WHERE p.page = 'NextSong'
"""

SUBSCRIPTION_PERIODS_SQL = "WITH " + _PLAYS + """
, moments AS (
    SELECT userId, ts, max(level) AS level FROM listen_events WHERE userId <> '' GROUP BY userId, ts
), marked AS (
    SELECT *, CASE WHEN level IS DISTINCT FROM lag(level) OVER w OR row_number() OVER w = 1 THEN 1 ELSE 0 END AS begins
    FROM moments WINDOW w AS (PARTITION BY userId ORDER BY ts)
), periods AS (
    SELECT userId, level, ts AS from_ts, lead(ts) OVER (PARTITION BY userId ORDER BY ts) AS to_ts FROM marked WHERE begins = 1
)
SELECT p.userId, p.level, from_ts, to_ts, count(d.ts) AS plays
FROM periods p LEFT JOIN distinct_plays d ON d.userId = p.userId AND d.ts >= from_ts AND (to_ts IS NULL OR d.ts < to_ts)
GROUP BY ALL
"""
