"""Reference SQL (DuckDB dialect) stating what the queries return.

Each constant is a complete query over the stored tables registered as views
under their own names (``job_files``, ``probes``, ``polls``, ``requests``,
``archive_samples``).  They are written independently of the Spark plans --
row by row, with correlated subqueries where that is plainest -- and the test
suite compares every Spark query with its SQL.
"""

from __future__ import annotations

# Job files that count as captures: base name monitoring-*.csv, not empty,
# no folder on the path starting with '_' or '.'.
LISTED_FILES = r"""
listed AS (
  SELECT path,
         regexp_extract(path, '[^/]*$') AS name,
         mtime, size_bytes, body,
         CASE WHEN contains(path, '/') THEN split_part(path, '/', 1) ELSE 'unknown' END AS vm_name
  FROM job_files
  WHERE starts_with(regexp_extract(path, '[^/]*$'), 'monitoring-')
    AND ends_with(regexp_extract(path, '[^/]*$'), '.csv')
    AND size_bytes > 0
    AND NOT regexp_matches(regexp_extract(path, '^(.*)/[^/]*$', 1), '(^|/)[_.]')
)"""

# Every line of every listed file, numbered, without a trailing CR.
FILE_LINES = r"""
file_lines AS (
  SELECT path, vm_name, i, regexp_replace(l, '\r$', '') AS line
  FROM (
    SELECT path, vm_name,
           unnest(string_split(body, chr(10))) AS l,
           generate_subscripts(string_split(body, chr(10)), 1) AS i
    FROM listed
  )
),
bad_files AS (
  SELECT DISTINCT path FROM file_lines
  WHERE (length(line) - length(replace(line, '"', ''))) % 2 = 1
),
kept_lines AS (
  SELECT path, vm_name, line,
         row_number() OVER (PARTITION BY path ORDER BY i) AS k
  FROM file_lines
  WHERE regexp_replace(line, '\s', '', 'g') <> ''
),
headers AS (
  SELECT path,
         list_transform(string_split(line, ','), lambda x: regexp_replace(x, '^"(.*)"$', '\1')) AS h
  FROM kept_lines WHERE k = 1
)"""

_COLUMNS = [
    "timestamp", "cpu_user", "cpu_system", "cpu_idle", "cpu_nice",
    "memory_used_mb", "memory_free_mb", "memory_cached_mb",
    "load1", "load5", "load15", "swap_used_mb", "swap_free_mb",
]
_GAUGES = _COLUMNS[1:]


def _field(column: str) -> str:
    pos = f"coalesce(list_position(h.h, '{column}'), 0)"
    return f"CASE WHEN {pos} > 0 THEN d.f[{pos}] END AS {column}"


def _lenient(column: str) -> str:
    prefix = (
        f"regexp_extract({column}, "
        r"'^\s*([+-]?(?:\d+(?:_\d+)*(?:\.\d+)?|\.\d+)(?:[eE][+-]?\d+)?)', 1)"
    )
    return f"coalesce(TRY_CAST(replace({prefix}, '_', '') AS DOUBLE), 0.0) AS {column}"


# Raw string rows bound by header name, in file order.
RAW_ROWS = (
    r"""
raw AS (
  SELECT d.path, d.seq, d.vm_name,
         """
    + ",\n         ".join(_field(c) for c in _COLUMNS)
    + r"""
  FROM (
    SELECT path, vm_name, k - 2 AS seq,
           list_transform(string_split(line, ','), lambda x: regexp_replace(x, '^"(.*)"$', '\1')) AS f
    FROM kept_lines WHERE k > 1 AND path NOT IN (SELECT path FROM bad_files)
  ) d JOIN headers h ON h.path = d.path
)"""
)

# Typed samples: lenient gauges, strict timestamps.
SAMPLE_ROWS = (
    r"""
samples AS (
  SELECT path, CAST(seq AS BIGINT) AS seq, vm_name, timestamp,
         CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN TRY_STRPTIME(timestamp, '%Y-%m-%d %H:%M:%S') END AS ts,
         """
    + ",\n         ".join(_lenient(g) for g in _GAUGES)
    + r"""
  FROM raw
)"""
)

SAMPLES_PREFIX = "WITH " + ",".join([LISTED_FILES, FILE_LINES, RAW_ROWS, SAMPLE_ROWS])

SUSPECT = (
    "(cpu_user = load1 AND cpu_system = load5 AND cpu_idle = load15 "
    "AND abs(cpu_user + cpu_system + cpu_idle - 100) > 2)"
)

SCAN_JOB_FILES_SQL = "WITH " + LISTED_FILES + "\nSELECT path, name, mtime, size_bytes FROM listed"

VM_FROM_PATH_SQL = "WITH " + LISTED_FILES + "\nSELECT path, vm_name FROM listed"

_JOB_START = r"""
CASE
  WHEN regexp_full_match(id, '\d{8}_\d{6}')
    THEN substr(id, 1, 4) || '-' || substr(id, 5, 2) || '-' || substr(id, 7, 2) || ' ' ||
         substr(id, 10, 2) || ':' || substr(id, 12, 2) || ':' || substr(id, 14, 2)
  WHEN regexp_full_match(id, '\d+_\d+_\d{10}')
    THEN strftime(make_timestamp(CAST(regexp_extract(id, '(\d{10})$', 1) AS BIGINT) * 1000000), '%Y-%m-%d %H:%M:%S')
  ELSE strftime(mtime, '%Y-%m-%d %H:%M:%S')
END || ' GMT'"""

CATALOG_TAIL = (
    r"""
named AS (
  SELECT *, regexp_replace(regexp_replace(name, '\.csv$', ''), '^monitoring-', '') AS id FROM listed
),
catalog AS (
  SELECT path, name, vm_name, """
    + _JOB_START
    + r""" AS job_start, mtime, size_bytes
  FROM named
)"""
)

CATALOG_ROWS = LISTED_FILES + "," + CATALOG_TAIL

JOB_START_FROM_NAME_SQL = "WITH " + CATALOG_ROWS + "\nSELECT path, job_start FROM catalog"

JOB_CATALOG_SQL = (
    "WITH "
    + CATALOG_ROWS
    + "\nSELECT path, name, vm_name, job_start, "
    "'[' || vm_name || '] ' || name || ' (' || job_start || ')' AS label FROM catalog"
)

JOBS_NEWEST_FIRST_SQL = (
    "WITH "
    + CATALOG_ROWS
    + "\nSELECT CAST(row_number() OVER (ORDER BY job_start COLLATE \"binary\" DESC, path COLLATE \"binary\" DESC) AS BIGINT) AS position, "
    "path, name, vm_name, job_start, "
    "'[' || vm_name || '] ' || name || ' (' || job_start || ')' AS label FROM catalog"
)

LATEST_FILE_PER_VM_SQL = (
    "WITH "
    + LISTED_FILES
    + """
SELECT vm_name, path, name, mtime, size_bytes FROM (
  SELECT *, row_number() OVER (PARTITION BY vm_name ORDER BY mtime DESC, path ASC) AS r FROM listed
) WHERE r = 1"""
)

SCAN_SAMPLES_SQL = (
    "WITH " + ",".join([LISTED_FILES, FILE_LINES, RAW_ROWS]) + "\nSELECT * FROM raw"
)

COERCE_SAMPLES_SQL = SAMPLES_PREFIX + "\nSELECT * FROM samples"

MEMORY_GB_SQL = (
    SAMPLES_PREFIX
    + """
SELECT path, seq, memory_used_mb / 1024 AS used_gb, memory_free_mb / 1024 AS free_gb,
       memory_cached_mb / 1024 AS cached_gb,
       memory_used_mb / 1024 + memory_free_mb / 1024 + memory_cached_mb / 1024 AS total_gb
FROM samples"""
)

SWAP_GB_SQL = (
    SAMPLES_PREFIX
    + "\nSELECT path, seq, swap_used_mb / 1024 AS swap_used_gb, swap_free_mb / 1024 AS swap_free_gb FROM samples"
)

JOB_MEMORY_TOTAL_SQL = (
    SAMPLES_PREFIX
    + """
SELECT path, round(max(memory_used_mb / 1024 + memory_free_mb / 1024 + memory_cached_mb / 1024), 2) AS memory_total_gb
FROM samples GROUP BY path"""
)

JOB_FIRST_SAMPLE_SQL = (
    SAMPLES_PREFIX
    + "\nSELECT path, coalesce(timestamp, '') || ' GMT' AS job_start FROM samples WHERE seq = 0"
)

ELAPSED_ROWS = r""",
elapsed AS (
  SELECT s.*, CAST(date_diff('second', f.ts, s.ts) AS BIGINT) AS elapsed_s
  FROM samples s LEFT JOIN (SELECT path, ts FROM samples WHERE seq = 0) f ON f.path = s.path
),
labelled AS (
  SELECT *,
    CASE WHEN elapsed_s IS NULL THEN NULL ELSE
      printf('%02d', CAST(floor(elapsed_s / 60.0) AS BIGINT)) || ':' ||
      printf('%02d', CASE WHEN elapsed_s >= 0 THEN elapsed_s - 60 * CAST(floor(elapsed_s / 60.0) AS BIGINT)
                          ELSE elapsed_s % 60 END)
    END AS elapsed_label
  FROM elapsed
)"""

ELAPSED_TIME_SQL = SAMPLES_PREFIX + ELAPSED_ROWS + "\nSELECT path, seq, elapsed_s, elapsed_label FROM labelled"

JOB_SUMMARY_ROWS = (
    ELAPSED_ROWS
    + rf""",
summary AS (
  SELECT path,
         any_value(vm_name) AS vm_name,
         coalesce(max(CASE WHEN seq = 0 THEN timestamp END), '') || ' GMT' AS job_start,
         CAST(count(*) AS BIGINT) AS n_samples,
         arg_max_null(elapsed_s, seq) AS duration_s,
         round(max(memory_used_mb / 1024 + memory_free_mb / 1024 + memory_cached_mb / 1024), 2) AS memory_total_gb,
         max(memory_used_mb / 1024) AS peak_used_gb,
         max(CASE WHEN NOT {SUSPECT} THEN cpu_user END) AS peak_cpu_user,
         max(load1) AS peak_load1,
         max(swap_used_mb / 1024) AS peak_swap_gb,
         CAST(max(CASE WHEN seq = 0 THEN ts END) AS DATE) AS day,
         bool_or(swap_used_mb > 0) AS swapped,
         bool_or(load1 >= 14) AS saturated
  FROM labelled GROUP BY path
)"""
)

JOB_SUMMARY_SQL = (
    SAMPLES_PREFIX
    + JOB_SUMMARY_ROWS
    + """
SELECT path, vm_name, job_start, n_samples, duration_s, memory_total_gb, peak_used_gb,
       peak_cpu_user, peak_load1, peak_swap_gb FROM summary"""
)

CPU_HOTSPOTS_SQL = (
    SAMPLES_PREFIX
    + f"""
SELECT path,
       CAST(count(*) FILTER (WHERE NOT {SUSPECT} AND cpu_user >= 80) AS BIGINT) AS n_compute_heavy,
       CAST(count(*) FILTER (WHERE NOT {SUSPECT} AND cpu_system >= 30) AS BIGINT) AS n_kernel_heavy,
       CAST(count(*) FILTER (WHERE {SUSPECT}) AS BIGINT) AS n_suspect
FROM samples GROUP BY path"""
)

MEMORY_PRESSURE_SQL = (
    SAMPLES_PREFIX
    + """
SELECT s.path,
       CAST(count(*) FILTER (WHERE p.seq IS NOT NULL AND s.memory_used_mb > p.memory_used_mb
                                AND s.memory_free_mb < p.memory_free_mb) AS BIGINT) AS n_pressure_steps,
       min(s.memory_free_mb / 1024) AS min_free_gb
FROM samples s LEFT JOIN samples p ON p.path = s.path AND p.seq = s.seq - 1
GROUP BY s.path"""
)

LOAD_SATURATION_SQL = (
    SAMPLES_PREFIX
    + """,
hot AS (SELECT path, seq, load1 FROM samples WHERE load1 >= 14),
runs AS (SELECT path, seq, load1, seq - row_number() OVER (PARTITION BY path ORDER BY seq) AS g FROM hot)
SELECT path, CAST(min(seq) AS BIGINT) AS start_seq, CAST(max(seq) AS BIGINT) AS end_seq,
       CAST(count(*) AS BIGINT) AS n_samples, max(load1) AS peak_load1
FROM runs GROUP BY path, g"""
)

SWAP_ACTIVITY_SQL = (
    SAMPLES_PREFIX
    + ELAPSED_ROWS
    + """
SELECT path, any_value(vm_name) AS vm_name,
       CAST(count(*) FILTER (WHERE swap_used_mb > 0) AS BIGINT) AS n_swapping,
       CAST(arg_min_null(elapsed_s, seq) FILTER (WHERE swap_used_mb > 0) AS BIGINT) AS first_swap_s,
       max(swap_used_mb / 1024) AS peak_swap_gb
FROM labelled GROUP BY path
HAVING count(*) FILTER (WHERE swap_used_mb > 0) > 0"""
)

CPU_LAYOUT_AUDIT_SQL = (
    SAMPLES_PREFIX
    + f"""
SELECT vm_name, CAST(count(DISTINCT path) AS BIGINT) AS n_jobs, CAST(count(*) AS BIGINT) AS n_samples,
       CAST(count(*) FILTER (WHERE {SUSPECT}) AS BIGINT) AS n_suspect,
       count(*) FILTER (WHERE {SUSPECT}) / count(*) AS suspect_share
FROM samples GROUP BY vm_name"""
)

SAMPLE_GAP_REPORT_SQL = (
    SAMPLES_PREFIX
    + """,
gaps AS (
  SELECT s.path, date_diff('second', p.ts, s.ts) AS gap
  FROM samples s LEFT JOIN samples p ON p.path = s.path AND p.seq = s.seq - 1
)
SELECT path, CAST(count(*) FILTER (WHERE gap > 15) AS BIGINT) AS n_gaps,
       CAST(max(gap) AS BIGINT) AS max_gap_s,
       CAST(count(*) FILTER (WHERE gap < 0) AS BIGINT) AS n_backwards
FROM gaps GROUP BY path"""
)

VM_JOB_HISTORY_SQL = (
    SAMPLES_PREFIX
    + """
SELECT vm_name, CAST(count(DISTINCT path) AS BIGINT) AS n_jobs, CAST(count(*) AS BIGINT) AS n_samples,
       min(ts) AS first_ts, max(ts) AS last_ts,
       round(max(memory_used_mb / 1024 + memory_free_mb / 1024 + memory_cached_mb / 1024), 2) AS max_memory_total_gb,
       CAST(count(DISTINCT CASE WHEN swap_used_mb > 0 THEN path END) AS BIGINT) AS n_swapping_jobs
FROM samples GROUP BY vm_name"""
)

DAILY_FLEET_USAGE_SQL = (
    SAMPLES_PREFIX
    + JOB_SUMMARY_ROWS
    + """
SELECT day, CAST(count(*) AS BIGINT) AS n_jobs, CAST(count(DISTINCT vm_name) AS BIGINT) AS n_vms,
       CAST(sum(n_samples) AS BIGINT) AS n_samples, CAST(sum(duration_s) AS BIGINT) AS busy_s,
       max(memory_total_gb) AS max_memory_total_gb,
       CAST(count(*) FILTER (WHERE swapped) AS BIGINT) AS n_swapping_jobs,
       CAST(count(*) FILTER (WHERE saturated) AS BIGINT) AS n_saturated_jobs
FROM summary WHERE day IS NOT NULL GROUP BY day"""
)

TOP_MEMORY_JOBS_SQL = (
    SAMPLES_PREFIX
    + JOB_SUMMARY_ROWS
    + """
SELECT day, CAST(r AS INTEGER) AS rank, path, vm_name, memory_total_gb, peak_used_gb FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY memory_total_gb DESC, path COLLATE "binary" ASC) AS r
  FROM summary WHERE day IS NOT NULL
) WHERE r <= 10"""
)

RUN_ROLLUP_SQL = (
    SAMPLES_PREFIX
    + JOB_SUMMARY_ROWS
    + r""",
runs AS (
  SELECT *, regexp_replace(regexp_replace(regexp_extract(path, '[^/]*$'), '\.csv$', ''), '^monitoring-', '') AS id
  FROM summary
)
SELECT regexp_extract(id, '^(\d+)_', 1) AS run_id, CAST(count(*) AS BIGINT) AS n_jobs,
       CAST(count(DISTINCT vm_name) AS BIGINT) AS n_vms, min(job_start COLLATE "binary") AS first_job_start,
       CAST(sum(duration_s) AS BIGINT) AS total_duration_s, max(memory_total_gb) AS max_memory_total_gb,
       bool_or(peak_swap_gb > 0) AS any_swap
FROM runs WHERE regexp_full_match(id, '\d+_\d*_\d{10}') GROUP BY 1"""
)

ARCHIVE_REFRESH_CANDIDATES_SQL = (
    SAMPLES_PREFIX
    + """
SELECT a.path, a.archived_rows, l.listed_rows FROM
  (SELECT path, CAST(count(DISTINCT seq) AS BIGINT) AS archived_rows FROM archive_samples GROUP BY path) a
  JOIN (SELECT path, CAST(count(*) AS BIGINT) AS listed_rows FROM samples GROUP BY path) l ON l.path = a.path
WHERE l.listed_rows > a.archived_rows"""
)

JOB_START_MISMATCH_SQL = (
    SAMPLES_PREFIX
    + ","
    + CATALOG_TAIL
    + """
SELECT c.path, c.vm_name, c.job_start AS name_start, coalesce(s.timestamp, '') || ' GMT' AS sample_start
FROM catalog c JOIN samples s ON s.path = c.path AND s.seq = 0
WHERE c.job_start <> coalesce(s.timestamp, '') || ' GMT'"""
)

# Probes -----------------------------------------------------------------------

_LAST_IOSTAT_FIELDS = r"""string_split_regex(trim(regexp_replace(
    list_filter(list_transform(string_split(iostat_text, chr(10)), lambda x: regexp_replace(x, '\r$', '')),
                lambda x: regexp_replace(x, '\s', '', 'g') <> '')[-1], '^\s+|\s+$', '', 'g')), '\s+')"""


def _lenient_expr(expr: str) -> str:
    prefix = (
        f"regexp_extract({expr}, "
        r"'^\s*([+-]?(?:\d+(?:_\d+)*(?:\.\d+)?|\.\d+)(?:[eE][+-]?\d+)?)', 1)"
    )
    return f"coalesce(TRY_CAST(replace({prefix}, '_', '') AS DOUBLE), 0.0)"


def _cpu(position: int) -> str:
    fields = _LAST_IOSTAT_FIELDS
    if position > 0:
        pick = f"({fields})[{position}]"
    else:
        pick = f"CASE WHEN len({fields}) >= {-position} THEN ({fields})[{position}] END"
    return f"round({_lenient_expr(pick)}, 2)"


CPU_FROM_PROBES_SQL = f"""
SELECT vm_name, ts, {_cpu(10)} AS cpu_user, {_cpu(11)} AS cpu_system, {_cpu(12)} AS cpu_idle, 0.0 AS cpu_nice
FROM probes"""

CPU_FROM_PROBES_CORRECTED_SQL = f"""
SELECT vm_name, ts, {_cpu(-6)} AS cpu_user, {_cpu(-5)} AS cpu_system, {_cpu(-4)} AS cpu_idle, 0.0 AS cpu_nice
FROM probes"""


def _pages(label: str, position: int) -> str:
    line = (
        f"list_filter(string_split(vm_stat_text, chr(10)), lambda x: contains(x, '{label}'))[1]"
    )
    field = rf"string_split_regex(regexp_replace({line}, '^\s+', ''), '\s+')[{position}]"
    return f"coalesce(TRY_CAST(replace({field}, '.', '') AS BIGINT), 0)"


def _mb(pages: str) -> str:
    return f"CAST(coalesce(({pages}) * page_size // 1048576, 0) AS DOUBLE)"


MEMORY_FROM_PROBES_SQL = f"""
SELECT vm_name, ts,
  {_mb(_pages('Pages active', 3) + ' + ' + _pages('Pages wired down', 4))} AS memory_used_mb,
  {_mb(_pages('Pages free', 3))} AS memory_free_mb,
  {_mb(_pages('Pages inactive', 3))} AS memory_cached_mb
FROM probes"""


def _ws_field(text: str, position: int) -> str:
    return rf"string_split_regex(regexp_replace({text}, '^\s+|\s+$', '', 'g'), '\s+')[{position}]"


LOAD_FROM_PROBES_SQL = f"""
SELECT vm_name, ts,
  {_lenient_expr(_ws_field('loadavg_text', 2))} AS load1,
  {_lenient_expr(_ws_field('loadavg_text', 3))} AS load5,
  {_lenient_expr(_ws_field('loadavg_text', 4))} AS load15
FROM probes"""

SWAP_FROM_PROBES_SQL = f"""
SELECT vm_name, ts,
  {_lenient_expr("replace(" + _ws_field('swap_text', 4) + ", 'M', '')")} AS swap_used_mb,
  {_lenient_expr("replace(" + _ws_field('swap_text', 7) + ", 'M', '')")} AS swap_free_mb
FROM probes"""

SWAP_FROM_PROBES_CORRECTED_SQL = rf"""
SELECT vm_name, ts,
  {_lenient_expr("regexp_replace(regexp_extract(swap_text, 'used =\\s*(\\S*)', 1), 'M$', '')")} AS swap_used_mb,
  {_lenient_expr("regexp_replace(regexp_extract(swap_text, 'free =\\s*(\\S*)', 1), 'M$', '')")} AS swap_free_mb
FROM probes"""

ARRIVAL_LAG_REPORT_SQL = """
SELECT 'probes' AS source, vm_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE epoch_us(received_ts) - epoch_us(ts) > 600000000) AS BIGINT) AS n_late,
       max((epoch_us(received_ts) - epoch_us(ts)) / 1e6) AS max_lag_s
FROM probes GROUP BY vm_name
UNION ALL
SELECT 'polls', vm_name, CAST(count(*) AS BIGINT),
       CAST(count(*) FILTER (WHERE epoch_us(received_ts) - epoch_us(ts) > 600000000) AS BIGINT),
       max((epoch_us(received_ts) - epoch_us(ts)) / 1e6)
FROM polls GROUP BY vm_name"""

# Job detection ----------------------------------------------------------------

SESSION_ROWS = r"""
p AS (SELECT DISTINCT vm_name, ts, active, run_id, run_number FROM polls),
e AS (SELECT *, coalesce(lag(active) OVER (
        PARTITION BY vm_name ORDER BY ts, active, run_id DESC NULLS LAST, run_number DESC NULLS LAST), false) AS prev FROM p),
edges AS (
  SELECT vm_name, ts, run_id, run_number, CASE WHEN active THEN 'start' ELSE 'stop' END AS edge
  FROM e WHERE active <> prev
),
b AS (SELECT *, lead(ts) OVER (PARTITION BY vm_name ORDER BY ts, edge DESC) AS next_ts FROM edges),
sessions AS (
  SELECT b.vm_name, b.ts AS start_ts, b.next_ts AS end_ts,
         (SELECT CAST(count(*) AS BIGINT) FROM p
           WHERE p.vm_name = b.vm_name AND p.active AND p.ts >= b.ts
             AND (b.next_ts IS NULL OR p.ts < b.next_ts)) AS n_polls,
         b.run_id, b.run_number
  FROM b WHERE edge = 'start'
),
named_sessions AS (
  SELECT *,
    CASE WHEN run_id IS NOT NULL AND run_id <> ''
         THEN run_id || '_' || coalesce(run_number, '') || '_' || CAST(CAST(floor(epoch_us(start_ts) / 1e6) AS BIGINT) AS VARCHAR)
         ELSE strftime(start_ts, '%Y%m%d_%H%M%S') END AS job_id
  FROM sessions
),
job_ids AS (SELECT *, vm_name || '/monitoring-' || job_id || '.csv' AS path FROM named_sessions)"""

ACTIVITY_EDGES_SQL = "WITH " + SESSION_ROWS + "\nSELECT vm_name, ts, edge FROM edges"

JOB_SESSIONS_SQL = "WITH " + SESSION_ROWS + "\nSELECT vm_name, start_ts, end_ts, n_polls, run_id, run_number FROM sessions"

JOB_IDS_SQL = "WITH " + SESSION_ROWS + "\nSELECT * FROM job_ids"

CONCURRENT_JOBS_SQL = (
    "WITH "
    + SESSION_ROWS
    + """,
minutes AS (
  SELECT vm_name, unnest(generate_series(date_trunc('minute', start_ts),
                                         date_trunc('minute', end_ts - INTERVAL 1 MICROSECOND),
                                         INTERVAL 1 MINUTE)) AS minute
  FROM sessions WHERE end_ts IS NOT NULL AND end_ts > start_ts
)
SELECT minute, CAST(count(*) AS BIGINT) AS n_jobs, CAST(count(DISTINCT vm_name) AS BIGINT) AS n_vms
FROM minutes GROUP BY minute"""
)

UNASSIGNED_READINGS_SQL = (
    "WITH "
    + SESSION_ROWS
    + """,
r AS (SELECT DISTINCT vm_name, ts FROM probes),
outside AS (
  SELECT r.* FROM r WHERE NOT EXISTS (
    SELECT 1 FROM sessions s WHERE s.vm_name = r.vm_name AND s.start_ts <= r.ts
      AND (s.end_ts IS NULL OR r.ts < s.end_ts))
)
SELECT vm_name, CAST(count(*) AS BIGINT) AS n_unassigned,
       CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM sessions s WHERE s.vm_name = o.vm_name
                                           AND s.end_ts IS NOT NULL AND s.end_ts <= o.ts)) AS BIGINT) AS n_after_close,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM outside o GROUP BY vm_name"""
)

RECONCILE_SESSIONS_FILES_SQL = (
    "WITH "
    + SESSION_ROWS
    + ","
    + LISTED_FILES
    + """
SELECT coalesce(s.path, l.path) AS path,
       CASE WHEN s.path IS NOT NULL AND l.path IS NOT NULL THEN 'both'
            WHEN s.path IS NOT NULL THEN 'session_only' ELSE 'file_only' END AS status,
       s.start_ts, s.end_ts, l.size_bytes
FROM (SELECT * FROM job_ids WHERE end_ts IS NOT NULL) s FULL OUTER JOIN listed l ON l.path = s.path"""
)

# Requests ----------------------------------------------------------------------

FILE_STATUS_ROWS = (
    LISTED_FILES
    + ","
    + FILE_LINES
    + """,
file_status AS (
  SELECT l.path,
         CASE WHEN l.path IN (SELECT path FROM bad_files) THEN 'parse_failed'
              WHEN (SELECT count(*) FROM kept_lines k WHERE k.path = l.path AND k.k > 1) = 0 THEN 'parse_failed'
              ELSE 'ok' END AS status
  FROM listed l
)"""
)

JOB_STATUS_SQL = (
    "WITH "
    + FILE_STATUS_ROWS
    + """
SELECT r.path, coalesce(f.status, 'not_found') AS status
FROM (SELECT DISTINCT path FROM requests) r LEFT JOIN file_status f ON f.path = r.path"""
)

REQUEST_OUTCOMES_DAILY_SQL = (
    "WITH "
    + FILE_STATUS_ROWS
    + """
SELECT CAST(r.requested_at AS DATE) AS day, coalesce(f.status, 'not_found') AS status,
       CAST(count(*) AS BIGINT) AS n_requests, CAST(count(DISTINCT r.path) AS BIGINT) AS n_paths
FROM requests r LEFT JOIN file_status f ON f.path = r.path
GROUP BY 1, 2"""
)

# Query name -> reference SQL, for every query that SQL can state.
# A VM's pool: its name without the last '-' part, or the whole name.
_POOL = "coalesce(nullif(regexp_extract(vm_name, '^(.+)-[^-]*$', 1), ''), vm_name)"

JOB_MEMORY_HEADROOM_SQL = (
    SAMPLES_PREFIX
    + f""",
per_job AS (
  SELECT path, any_value(vm_name) AS vm_name,
         max(memory_used_mb / 1024 + memory_free_mb / 1024 + memory_cached_mb / 1024) AS total_gb,
         max(memory_used_mb / 1024) AS peak_used_gb
  FROM samples GROUP BY path
),
measured AS (
  SELECT {_POOL} AS pool, total_gb, peak_used_gb / total_gb AS peak_share
  FROM per_job WHERE total_gb > 0
)
SELECT pool, CAST(count(*) AS BIGINT) AS n_jobs,
       CAST(count(*) FILTER (WHERE peak_share >= 0.9) AS BIGINT) AS n_near_full,
       count(*) FILTER (WHERE peak_share >= 0.9) / count(*) AS near_full_share,
       avg(peak_share) AS mean_peak_share, max(peak_share) AS max_peak_share,
       round(max(total_gb), 2) AS max_memory_total_gb
FROM measured GROUP BY pool"""
)

POOL_CPU_SATURATION_DAILY_SQL = (
    SAMPLES_PREFIX
    + JOB_SUMMARY_ROWS
    + f""",
episodes AS (
  SELECT s.path,
         count(*) FILTER (WHERE s.load1 >= 14) AS n_sat,
         count(*) FILTER (WHERE s.load1 >= 14 AND (p.seq IS NULL OR p.load1 < 14)) AS n_episodes
  FROM samples s LEFT JOIN samples p ON p.path = s.path AND p.seq = s.seq - 1
  GROUP BY s.path
),
jobs AS (
  SELECT {_POOL} AS pool, day, duration_s, e.n_sat, e.n_episodes
  FROM summary JOIN episodes e USING (path) WHERE day IS NOT NULL
),
per_day AS (
  SELECT pool, day, CAST(count(*) AS BIGINT) AS n_jobs,
         coalesce(sum(duration_s), 0) / 3600.0 AS job_hours,
         CAST(sum(n_sat) AS BIGINT) AS n_saturated_samples,
         CAST(sum(n_episodes) AS BIGINT) AS n_episodes
  FROM jobs GROUP BY pool, day
)
SELECT *,
       CASE WHEN job_hours > 0 THEN n_saturated_samples / job_hours END AS saturated_samples_per_job_hour,
       CASE WHEN job_hours > 0 THEN n_episodes / job_hours END AS episodes_per_job_hour
FROM per_day"""
)

# Stalls: per active poll inside a job, the latest earlier reading of the job
# (or the job start); the first poll more than the limit after it raises the alert.
def reading_stalls_sql(limit_s: int = 60) -> str:
    return (
        "WITH "
        + SESSION_ROWS
        + f""",
r AS (SELECT DISTINCT vm_name, ts FROM probes WHERE ts IS NOT NULL),
ap AS (SELECT DISTINCT vm_name, ts FROM polls WHERE active AND ts IS NOT NULL),
inside AS (
  SELECT j.path, j.vm_name, j.start_ts, ap.ts AS poll_ts,
         (SELECT max(r.ts) FROM r
           WHERE r.vm_name = ap.vm_name AND r.ts >= j.start_ts AND r.ts < ap.ts) AS last_reading_ts
  FROM ap JOIN job_ids j
    ON j.vm_name = ap.vm_name AND ap.ts >= j.start_ts AND (j.end_ts IS NULL OR ap.ts < j.end_ts)
),
late AS (
  SELECT *, coalesce(last_reading_ts, start_ts) AS ref FROM inside
  WHERE date_diff('microsecond', coalesce(last_reading_ts, start_ts), poll_ts) > {limit_s * 1_000_000}
)
SELECT path, vm_name, start_ts, last_reading_ts, min(poll_ts) AS alert_ts,
       date_diff('microsecond', ref, min(poll_ts)) / 1e6 AS silent_s
FROM late GROUP BY path, vm_name, start_ts, last_reading_ts, ref"""
    )


READING_STALLS_SQL = reading_stalls_sql()

# Busy time: each job's span (open jobs end at the VM's last poll) cut into
# its days; per VM and day, the jobs started, the jobs open and the seconds.
VM_BUSY_DAILY_SQL = (
    "WITH "
    + SESSION_ROWS
    + """,
last_poll AS (SELECT vm_name, max(ts) AS last_poll FROM polls GROUP BY vm_name),
spans AS (
  SELECT s.vm_name, s.start_ts, coalesce(s.end_ts, l.last_poll) AS stop_ts
  FROM sessions s LEFT JOIN last_poll l ON l.vm_name = s.vm_name
),
days AS (
  SELECT vm_name, start_ts, stop_ts,
         CAST(unnest(generate_series(CAST(start_ts AS DATE),
                                     CAST(greatest(start_ts, stop_ts - INTERVAL 1 MICROSECOND) AS DATE),
                                     INTERVAL 1 DAY)) AS DATE) AS day
  FROM spans
)
SELECT vm_name, day,
       CAST(count(*) FILTER (WHERE day = CAST(start_ts AS DATE)) AS BIGINT) AS n_jobs_started,
       CAST(count(*) AS BIGINT) AS n_jobs_open,
       sum(date_diff('microsecond', greatest(start_ts, CAST(day AS TIMESTAMP)),
                     least(stop_ts, CAST(day AS TIMESTAMP) + INTERVAL 1 DAY))) / 1e6 AS busy_s,
       sum(date_diff('microsecond', greatest(start_ts, CAST(day AS TIMESTAMP)),
                     least(stop_ts, CAST(day AS TIMESTAMP) + INTERVAL 1 DAY))) / 1e6 / 86400 AS busy_share
FROM days GROUP BY vm_name, day"""
)

# Per CI run across its VMs: jobs, first start, last end once all have
# closed, and the closed job that ended last.
RUN_WALL_TIME_SQL = (
    "WITH "
    + SESSION_ROWS
    + """
SELECT run_id, CAST(count(*) AS BIGINT) AS n_jobs, CAST(count(DISTINCT vm_name) AS BIGINT) AS n_vms,
       CAST(count(*) FILTER (WHERE end_ts IS NULL) AS BIGINT) AS n_open,
       min(start_ts) AS first_start_ts,
       CASE WHEN count(*) FILTER (WHERE end_ts IS NULL) = 0 THEN max(end_ts) END AS last_end_ts,
       CASE WHEN count(*) FILTER (WHERE end_ts IS NULL) = 0
            THEN date_diff('microsecond', min(start_ts), max(end_ts)) / 1e6 END AS wall_s,
       (SELECT j2.path FROM job_ids j2
         WHERE j2.run_id = j.run_id AND j2.end_ts IS NOT NULL
         ORDER BY j2.end_ts DESC, j2.path COLLATE "binary" DESC LIMIT 1) AS last_path
FROM job_ids j WHERE run_id IS NOT NULL AND run_id <> '' GROUP BY run_id"""
)

# Thirds of a job by position: sample seq of n is in phase (3 * seq) // n.
JOB_PHASE_PROFILE_SQL = (
    SAMPLES_PREFIX
    + f""",
lengths AS (SELECT path, count(*) AS n FROM samples GROUP BY path),
phased AS (SELECT s.*, (3 * s.seq) // l.n AS ph FROM samples s JOIN lengths l ON l.path = s.path)
SELECT path, CASE ph WHEN 0 THEN 'first' WHEN 1 THEN 'middle' ELSE 'last' END AS phase,
       CAST(count(*) AS BIGINT) AS n_samples,
       avg(CASE WHEN NOT {SUSPECT} THEN cpu_user END) AS mean_cpu_user,
       avg(memory_used_mb / 1024) AS mean_used_gb,
       avg(load1) AS mean_load1
FROM phased GROUP BY path, ph"""
)

# Idle time before each job: from the VM's first poll for its first job,
# from the end of its previous job otherwise; per pool, start hour and kind.
POOL_QUEUE_WAIT_SQL = (
    "WITH "
    + SESSION_ROWS
    + f""",
first_poll AS (SELECT vm_name, min(ts) AS first_poll FROM polls GROUP BY vm_name),
ordered AS (
  SELECT s.vm_name, s.start_ts,
         (SELECT p.end_ts FROM sessions p WHERE p.vm_name = s.vm_name AND p.start_ts < s.start_ts
           ORDER BY p.start_ts DESC LIMIT 1) AS prev_end,
         EXISTS (SELECT 1 FROM sessions p WHERE p.vm_name = s.vm_name AND p.start_ts < s.start_ts) AS has_prev,
         f.first_poll
  FROM sessions s LEFT JOIN first_poll f ON f.vm_name = s.vm_name
),
waits AS (
  SELECT {_POOL} AS pool, date_trunc('hour', start_ts) AS hour,
         CASE WHEN has_prev THEN 'between_jobs' ELSE 'before_first_job' END AS kind,
         date_diff('microsecond', CASE WHEN has_prev THEN prev_end ELSE first_poll END, start_ts) / 1e6 AS wait_s
  FROM ordered
)
SELECT pool, hour, kind, CAST(count(*) AS BIGINT) AS n_starts, avg(wait_s) AS mean_wait_s, max(wait_s) AS max_wait_s
FROM waits GROUP BY pool, hour, kind"""
)

# Least-squares line of used GB over seconds since the job's first row.
MEMORY_GROWTH_SQL = (
    SAMPLES_PREFIX
    + ELAPSED_ROWS
    + """
SELECT path,
       CAST(regr_count(memory_used_mb / 1024, CAST(elapsed_s AS DOUBLE)) AS BIGINT) AS n_points,
       regr_slope(memory_used_mb / 1024, CAST(elapsed_s AS DOUBLE)) * 3600 AS growth_gb_per_hour,
       regr_r2(memory_used_mb / 1024, CAST(elapsed_s AS DOUBLE)) AS r2
FROM labelled GROUP BY path"""
)

# Every distinct capture as a reading, and in the job open on its VM at that time.
CAPTURED_ROWS = f"""
captures AS (SELECT DISTINCT vm_name, ts, iostat_text, vm_stat_text, loadavg_text, swap_text, page_size FROM probes),
readings AS (
  SELECT vm_name, ts, strftime(ts, '%Y-%m-%d %H:%M:%S') AS timestamp,
    {_cpu(10)} AS cpu_user, {_cpu(11)} AS cpu_system, {_cpu(12)} AS cpu_idle, 0.0 AS cpu_nice,
    {_mb(_pages('Pages active', 3) + ' + ' + _pages('Pages wired down', 4))} AS memory_used_mb,
    {_mb(_pages('Pages free', 3))} AS memory_free_mb,
    {_mb(_pages('Pages inactive', 3))} AS memory_cached_mb,
    {_lenient_expr(_ws_field('loadavg_text', 2))} AS load1,
    {_lenient_expr(_ws_field('loadavg_text', 3))} AS load5,
    {_lenient_expr(_ws_field('loadavg_text', 4))} AS load15,
    {_lenient_expr("replace(" + _ws_field('swap_text', 4) + ", 'M', '')")} AS swap_used_mb,
    {_lenient_expr("replace(" + _ws_field('swap_text', 7) + ", 'M', '')")} AS swap_free_mb
  FROM captures
),
captured AS (
  SELECT j.path, row_number() OVER (PARTITION BY j.path ORDER BY r.ts, {", ".join("r." + g for g in _GAUGES)}) - 1 AS seq, r.*
  FROM readings r JOIN job_ids j
    ON j.vm_name = r.vm_name AND r.ts >= j.start_ts AND (j.end_ts IS NULL OR r.ts < j.end_ts)
)"""

# Load, memory and swap of every capture, swap read by its labels.
READINGS_CORRECTED = f"""
readings_corrected AS (
  SELECT DISTINCT vm_name, ts, {_lenient_expr(_ws_field('loadavg_text', 2))} AS load1,
    {_mb(_pages('Pages active', 3) + ' + ' + _pages('Pages wired down', 4))} AS memory_used_mb,
    {_lenient_expr("regexp_replace(regexp_extract(swap_text, 'used =\\s*(\\S*)', 1), 'M$', '')")} AS swap_used_mb
  FROM probes
)"""

BUILD_JOB_HISTORY_SQL = (
    SAMPLES_PREFIX
    + ","
    + SESSION_ROWS
    + ","
    + CAPTURED_ROWS
    + f""",
copies AS (
  SELECT path, seq, vm_name, timestamp, ts, {", ".join(_GAUGES)}, 'file' AS source, 1 AS place FROM samples
  UNION ALL
  SELECT path, seq, vm_name, timestamp, ts, {", ".join(_GAUGES)}, 'archive', 2 FROM archive_samples
  UNION ALL
  SELECT path, seq, vm_name, timestamp, ts, {", ".join(_GAUGES)}, 'probes', 3 FROM captured
),
sizes AS (SELECT path, source, place, count(*) AS n FROM copies GROUP BY ALL)
SELECT c.* EXCLUDE (place) FROM copies c
WHERE c.source = (SELECT s.source FROM sizes s WHERE s.path = c.path ORDER BY s.n DESC, s.place LIMIT 1)"""
)

REPAIR_JOB_CAPTURES_SQL = (
    SAMPLES_PREFIX
    + rf""",
cpu_sets AS (
  SELECT DISTINCT vm_name, date_trunc('second', ts) AS second, {_cpu(-6)} AS u, {_cpu(-5)} AS s, {_cpu(-4)} AS i
  FROM probes WHERE len({_LAST_IOSTAT_FIELDS}) >= 6
),
swap_sets AS (
  SELECT DISTINCT vm_name, date_trunc('second', ts) AS second,
    {_lenient_expr("regexp_replace(regexp_extract(swap_text, 'used =\\s*(\\S*)', 1), 'M$', '')")} AS used,
    {_lenient_expr("regexp_replace(regexp_extract(swap_text, 'free =\\s*(\\S*)', 1), 'M$', '')")} AS free
  FROM probes WHERE contains(swap_text, 'used =') AND contains(swap_text, 'free =')
),
cpu AS (SELECT vm_name, second, any_value(u) AS u, any_value(s) AS s, any_value(i) AS i FROM cpu_sets GROUP BY 1, 2 HAVING count(*) = 1),
swap AS (SELECT vm_name, second, any_value(used) AS used, any_value(free) AS free FROM swap_sets GROUP BY 1, 2 HAVING count(*) = 1),
mended AS (
  SELECT f.* REPLACE (
      coalesce(c.u, f.cpu_user) AS cpu_user, coalesce(c.s, f.cpu_system) AS cpu_system, coalesce(c.i, f.cpu_idle) AS cpu_idle,
      coalesce(w.used, f.swap_used_mb) AS swap_used_mb, coalesce(w.free, f.swap_free_mb) AS swap_free_mb),
    coalesce(c.u <> f.cpu_user OR c.s <> f.cpu_system OR c.i <> f.cpu_idle, false)
      OR coalesce(w.used <> f.swap_used_mb OR w.free <> f.swap_free_mb, false) AS repaired
  FROM samples f
  LEFT JOIN cpu c ON c.vm_name = f.vm_name AND c.second = f.ts
  LEFT JOIN swap w ON w.vm_name = f.vm_name AND w.second = f.ts
)
SELECT * FROM mended"""
)

CAPTURE_DELIVERY_AUDIT_SQL = (
    SAMPLES_PREFIX
    + ","
    + SESSION_ROWS
    + ","
    + CAPTURED_ROWS
    + """,
events AS (SELECT DISTINCT vm_name, ts FROM completions),
counted AS (
  SELECT j.vm_name, j.start_ts, j.end_ts, j.path,
    (SELECT count(*) FROM events e WHERE e.vm_name = j.vm_name AND e.ts >= j.start_ts AND NOT EXISTS (
       SELECT 1 FROM job_ids k WHERE k.vm_name = j.vm_name AND k.start_ts > j.start_ts AND k.start_ts <= e.ts)) AS n_events,
    (SELECT count(*) FROM captured c WHERE c.path = j.path) AS captured_rows,
    (SELECT count(*) FROM samples s WHERE s.path = j.path) AS filed_rows,
    (SELECT count(*) FROM archive_samples a WHERE a.path = j.path) AS archived_rows
  FROM job_ids j
)
SELECT *, CASE WHEN archived_rows > 0 AND captured_rows <= archived_rows AND filed_rows <= archived_rows THEN 'archived'
               WHEN archived_rows > 0 THEN 'stale' WHEN filed_rows > 0 THEN 'unpublished'
               WHEN captured_rows > 0 THEN 'recoverable' ELSE 'lost' END AS state
FROM counted"""
)

POOL_WEEKLY_TREND_SQL = (
    SAMPLES_PREFIX
    + JOB_SUMMARY_ROWS
    + f""",
weekly AS (
  SELECT {_POOL} AS pool, CAST(date_trunc('week', day) AS DATE) AS week, count(*) AS n_jobs,
         median(duration_s) AS median_duration_s, median(peak_used_gb) AS median_peak_used_gb, median(peak_load1) AS median_peak_load1
  FROM summary WHERE day IS NOT NULL GROUP BY ALL
)
SELECT w.*,
       CASE WHEN b.median_duration_s > 0 THEN w.median_duration_s / b.median_duration_s END AS duration_ratio,
       CASE WHEN b.median_peak_used_gb > 0 THEN w.median_peak_used_gb / b.median_peak_used_gb END AS used_ratio,
       CASE WHEN b.median_peak_load1 > 0 THEN w.median_peak_load1 / b.median_peak_load1 END AS load_ratio
FROM weekly w LEFT JOIN weekly b ON b.pool = w.pool AND b.week = w.week - 7"""
)

LEAK_SUSPECTS_SQL = (
    SAMPLES_PREFIX
    + f""",
fits AS (
  SELECT path, any_value(vm_name) AS vm_name, count(*) AS n_samples,
         round(regr_slope(memory_used_mb / 1024, epoch_us(ts) / 3.6e9), 4) AS gb_per_hour,
         round(regr_r2(memory_used_mb / 1024, epoch_us(ts) / 3.6e9), 4) AS r2
  FROM samples WHERE ts IS NOT NULL GROUP BY path
)
SELECT {_POOL} AS pool, row_number() OVER (PARTITION BY {_POOL} ORDER BY gb_per_hour DESC, path) AS rank,
       path, vm_name, gb_per_hour, r2, n_samples
FROM fits WHERE gb_per_hour >= 1 AND r2 >= 0.8 AND n_samples >= 12"""
)

THIN_ARCHIVE_SQL = """
WITH jobs AS (
    SELECT path, max(job_date) < (SELECT max(job_date) FROM archive_samples) - 7 AS old,
           arg_min(coalesce(ts, TIMESTAMP '1900-01-01'), seq) AS start, min(seq) AS first, max(seq) AS last
    FROM archive_samples GROUP BY path
), rows AS (
    SELECT a.*, old, first, last, floor(epoch_us(ts - start) / 3e8) AS block,
           CASE WHEN NOT (cpu_user = load1 AND cpu_system = load5 AND cpu_idle = load15
                          AND abs(cpu_user + cpu_system + cpu_idle - 100) > 2) THEN cpu_user END AS cpu
    FROM archive_samples a JOIN jobs USING (path)
), ranked AS (
    SELECT *,
           row_number() OVER (b ORDER BY load1 DESC NULLS LAST, seq) AS r1,
           row_number() OVER (b ORDER BY memory_used_mb DESC NULLS LAST, seq) AS r2,
           row_number() OVER (b ORDER BY swap_used_mb DESC NULLS LAST, seq) AS r3,
           row_number() OVER (b ORDER BY memory_used_mb + memory_free_mb + memory_cached_mb DESC NULLS LAST, seq) AS r4,
           row_number() OVER (b ORDER BY cpu DESC NULLS LAST, seq) AS r5,
           row_number() OVER (b ORDER BY memory_free_mb NULLS LAST, seq) AS r6
    FROM rows WINDOW b AS (PARTITION BY path, block)
)
SELECT path, seq, vm_name, timestamp, ts, cpu_user, cpu_system, cpu_idle, cpu_nice, memory_used_mb, memory_free_mb,
       memory_cached_mb, load1, load5, load15, swap_used_mb, swap_free_mb, job_date
FROM ranked
WHERE NOT coalesce(old, false) OR seq IN (first, last) OR (r1 = 1 AND load1 IS NOT NULL) OR (r2 = 1 AND memory_used_mb IS NOT NULL)
   OR (r3 = 1 AND swap_used_mb IS NOT NULL) OR (r4 = 1 AND memory_used_mb + memory_free_mb + memory_cached_mb IS NOT NULL)
   OR (r5 = 1 AND cpu IS NOT NULL) OR (r6 = 1 AND memory_free_mb IS NOT NULL)
"""

REFERENCE_SQL = {
    "scan_job_files": SCAN_JOB_FILES_SQL,
    "vm_from_path": VM_FROM_PATH_SQL,
    "job_start_from_name": JOB_START_FROM_NAME_SQL,
    "job_catalog": JOB_CATALOG_SQL,
    "jobs_newest_first": JOBS_NEWEST_FIRST_SQL,
    "list_jobs": JOBS_NEWEST_FIRST_SQL,
    "latest_file_per_vm": LATEST_FILE_PER_VM_SQL,
    "scan_samples": SCAN_SAMPLES_SQL,
    "coerce_samples": COERCE_SAMPLES_SQL,
    "ingest_job_files": COERCE_SAMPLES_SQL,
    "memory_gb": MEMORY_GB_SQL,
    "swap_gb": SWAP_GB_SQL,
    "job_memory_total": JOB_MEMORY_TOTAL_SQL,
    "job_first_sample": JOB_FIRST_SAMPLE_SQL,
    "elapsed_time": ELAPSED_TIME_SQL,
    "job_summary": JOB_SUMMARY_SQL,
    "cpu_hotspots": CPU_HOTSPOTS_SQL,
    "memory_pressure": MEMORY_PRESSURE_SQL,
    "load_saturation": LOAD_SATURATION_SQL,
    "swap_activity": SWAP_ACTIVITY_SQL,
    "cpu_layout_audit": CPU_LAYOUT_AUDIT_SQL,
    "sample_gap_report": SAMPLE_GAP_REPORT_SQL,
    "vm_job_history": VM_JOB_HISTORY_SQL,
    "daily_fleet_usage": DAILY_FLEET_USAGE_SQL,
    "top_memory_jobs": TOP_MEMORY_JOBS_SQL,
    "run_rollup": RUN_ROLLUP_SQL,
    "archive_refresh_candidates": ARCHIVE_REFRESH_CANDIDATES_SQL,
    "job_start_mismatch": JOB_START_MISMATCH_SQL,
    "cpu_from_probes": CPU_FROM_PROBES_SQL,
    "cpu_from_probes_corrected": CPU_FROM_PROBES_CORRECTED_SQL,
    "memory_from_probes": MEMORY_FROM_PROBES_SQL,
    "load_from_probes": LOAD_FROM_PROBES_SQL,
    "swap_from_probes": SWAP_FROM_PROBES_SQL,
    "swap_from_probes_corrected": SWAP_FROM_PROBES_CORRECTED_SQL,
    "arrival_lag_report": ARRIVAL_LAG_REPORT_SQL,
    "activity_edges": ACTIVITY_EDGES_SQL,
    "job_sessions": JOB_SESSIONS_SQL,
    "job_ids": JOB_IDS_SQL,
    "concurrent_jobs": CONCURRENT_JOBS_SQL,
    "unassigned_readings": UNASSIGNED_READINGS_SQL,
    "reconcile_sessions_files": RECONCILE_SESSIONS_FILES_SQL,
    "job_status": JOB_STATUS_SQL,
    "serve_job_requests": JOB_STATUS_SQL,
    "request_outcomes_daily": REQUEST_OUTCOMES_DAILY_SQL,
    "job_memory_headroom": JOB_MEMORY_HEADROOM_SQL,
    "pool_cpu_saturation_daily": POOL_CPU_SATURATION_DAILY_SQL,
    "reading_stalls": READING_STALLS_SQL,
    "vm_busy_daily": VM_BUSY_DAILY_SQL,
    "run_wall_time": RUN_WALL_TIME_SQL,
    "job_phase_profile": JOB_PHASE_PROFILE_SQL,
    "pool_queue_wait": POOL_QUEUE_WAIT_SQL,
    "memory_growth": MEMORY_GROWTH_SQL,
    "build_job_history": BUILD_JOB_HISTORY_SQL,
    "repair_job_captures": REPAIR_JOB_CAPTURES_SQL,
    "capture_delivery_audit": CAPTURE_DELIVERY_AUDIT_SQL,
    "pool_weekly_trend": POOL_WEEKLY_TREND_SQL,
    "leak_suspects": LEAK_SUSPECTS_SQL,
    "thin_archive": THIN_ARCHIVE_SQL,
}
