"""Reference SQL for the named reports, for DuckDB over the same tables.

Each constant computes one report of ``logtrail.plans.queries`` straight from
the raw tables registered as views (``audit_lines``, ``syslog_lines``,
``sales_lines``, ``login_store``).  The SQL is written independently of the
Spark plans - plain windows and ordered string aggregation instead of the
bucketed operators - so the two can be compared row for row in tests.
"""

from __future__ import annotations


def _kv(tok: str) -> str:
    """SQL for the value of a key=value token (see ``functions.tokens.kv``)."""
    return f"(CASE WHEN regexp_matches({tok}, '=[^=]') THEN split_part({tok}, '=', 2) END)"


def _first_kv(prefix: str) -> str:
    return _kv(f"list_filter(tokens, lambda t: starts_with(t, '{prefix}'))[1]")


_HEADER = r"^msg=audit\((\d+)\.(\d{3}):(\d+)\):$"
_UPPER = "translate(type, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"

# Audit lines with line, tokens, node, type and the audit header fields.
AUDIT_CTE = f"""
audit_text AS (
  SELECT line_id, file, timezone('UTC', received_at) AS received_at, value,
         regexp_replace(value, '\\r$', '') AS line
  FROM audit_lines),
audit_tok AS (SELECT *, string_split(line, ' ') AS tokens FROM audit_text),
audit AS (
  SELECT *, {_kv('tokens[1]')} AS node, {_kv('tokens[2]')} AS type,
         CASE WHEN regexp_full_match(tokens[3], '{_HEADER}')
              THEN regexp_extract(tokens[3], '{_HEADER}', 1) END AS key_time,
         CASE WHEN regexp_full_match(tokens[3], '{_HEADER}')
              THEN TRY_CAST(regexp_extract(tokens[3], '{_HEADER}', 1) AS BIGINT) END AS epoch_sec,
         CASE WHEN regexp_full_match(tokens[3], '{_HEADER}')
              THEN TRY_CAST(regexp_extract(tokens[3], '{_HEADER}', 1) AS BIGINT) * 1000
                   + TRY_CAST(regexp_extract(tokens[3], '{_HEADER}', 2) AS BIGINT) END AS epoch_ms,
         CASE WHEN regexp_full_match(tokens[3], '{_HEADER}')
              THEN TRY_CAST(regexp_extract(tokens[3], '{_HEADER}', 3) AS BIGINT) END AS serial
  FROM audit_tok),
ev AS (
  SELECT line_id, value, node, type, epoch_ms, serial, CAST(pos - 1 AS INTEGER) AS position,
         {_kv('tok')} AS session_id
  FROM (SELECT *, unnest(tokens) AS tok, generate_subscripts(tokens, 1) AS pos FROM audit)
  WHERE contains(tok, 'ses=')),
logins AS (
  SELECT *, {_kv('tokens[12]')} AS "from", {_kv('tokens[16]')} AS username,
         {_kv('tokens[13]')} AS ip, node AS hostname
  FROM audit WHERE {_UPPER} = 'USER_LOGIN' AND contains(line, 'res=success')),
keyed AS (
  SELECT *, node || '|' || type || '|' || key_time AS row_key
  FROM logins WHERE node IS NOT NULL AND epoch_sec IS NOT NULL),
loadable AS (
  SELECT * FROM keyed WHERE "from" IS NOT NULL AND username IS NOT NULL AND ip IS NOT NULL),
latest AS (
  SELECT row_key, "from", username, ip, hostname FROM loadable
  QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY epoch_ms DESC, serial DESC, "from" DESC,
                             username DESC, ip DESC, hostname DESC) = 1),
span_ev AS (
  SELECT DISTINCT value, session_id, node, type, epoch_ms, serial FROM ev
  WHERE session_id IS NOT NULL AND session_id <> '4294967295' AND epoch_ms IS NOT NULL)
"""

_COMPAT = """
compat AS (
  SELECT *, CASE WHEN length(tokens[3]) >= 10 AND length(tokens[1]) - 4 >= 0
                      AND length(tokens[1]) - 4 <= length(split_part(substr(tokens[3], 11), ':', 1))
                 THEN substr(split_part(substr(tokens[3], 11), ':', 1), 1, length(tokens[1]) - 4) END
              AS key_time_compat
  FROM logins)
"""


def _audit(body: str, extra: str = "") -> str:
    return "WITH " + AUDIT_CTE + ("," + extra if extra else "") + body


def _ms(col: str) -> str:
    return f"make_timestamp(({col}) * 1000)"


def _sec(col: str) -> str:
    return f"make_timestamp(({col}) * 1000000)"


AUDIT_RECORDS_SQL = _audit("SELECT line_id, tokens, node, type FROM audit")

AUDIT_EVENT_TIME_SQL = _audit("SELECT line_id, key_time, epoch_sec, epoch_ms, serial FROM audit")

AUDIT_EVENT_TIME_COMPAT_SQL = _audit("""
SELECT line_id, substr(p, 1, n) AS key_time FROM (
  SELECT line_id, tokens[3] AS t2, length(tokens[1]) - 4 AS n,
         split_part(substr(tokens[3], 11), ':', 1) AS p FROM audit)
WHERE t2 IS NOT NULL AND length(t2) >= 10 AND n >= 0 AND n <= length(p)""")

SCAN_FIRST_WEEK_SQL = r"""
SELECT line_id, file, value FROM audit_lines
WHERE regexp_full_match(file, '/landing/audit/dt=2026-03-0[2-8]/[^/]*\.log')
  AND NOT regexp_matches(file, '/[_.][^/]*$')"""

SESSION_EVENTS_SQL = _audit("SELECT line_id, position, session_id, type, epoch_ms, serial FROM ev")

SESSION_JOB_REJECTS_SQL = _audit(f"""
SELECT line_id, value, reason FROM (
  SELECT line_id, value,
         CASE WHEN type IS NULL THEN 'no_type'
              WHEN len(list_filter(tokens, lambda t: contains(t, 'ses=') AND {_kv('t')} IS NULL)) > 0
              THEN 'empty_session' END AS reason
  FROM audit) WHERE reason IS NOT NULL""")

SESSION_TRACES_SQL = _audit("""
SELECT session_id,
       ' ' || string_agg(type, ' ' ORDER BY epoch_ms NULLS FIRST, serial NULLS FIRST, type NULLS FIRST)
         AS events
FROM ev WHERE session_id IS NOT NULL AND type IS NOT NULL GROUP BY session_id""")

SESSION_TRACES_BY_HOST_SQL = _audit("""
SELECT node, session_id,
       ' ' || string_agg(type, ' ' ORDER BY epoch_ms NULLS FIRST, serial NULLS FIRST, type NULLS FIRST)
         AS events,
       count(*) AS event_count
FROM ev WHERE session_id IS NOT NULL AND type IS NOT NULL AND session_id <> '4294967295'
GROUP BY node, session_id""")

BAD_LINE_SHARE_PER_FILE_SQL = _audit(f"""
SELECT file, count(*) AS lines, count(*) FILTER (WHERE bad) AS bad_lines,
       CAST(count(*) FILTER (WHERE bad) AS DOUBLE) / count(*) AS bad_share
FROM (SELECT file, type IS NULL
             OR len(list_filter(tokens, lambda t: contains(t, 'ses=') AND {_kv('t')} IS NULL)) > 0 AS bad
      FROM audit) GROUP BY file""")

SESSION_SPANS_SQL = _audit(f"""
SELECT node, session_id, {_ms('min(epoch_ms)')} AS first_event, {_ms('max(epoch_ms)')} AS last_event,
       (max(epoch_ms) - min(epoch_ms)) / 1000.0 AS duration_seconds, count(*) AS events,
       count(DISTINCT type) AS types
FROM span_ev GROUP BY node, session_id""")

SESSION_EVENT_TRANSITIONS_SQL = _audit("""
SELECT from_type, to_type, count(*) AS transitions,
       count(DISTINCT {'n': node, 's': session_id}) AS sessions
FROM (SELECT node, session_id, type AS to_type,
             lag(type) OVER w AS from_type, row_number() OVER w AS rn
      FROM span_ev
      WINDOW w AS (PARTITION BY node, session_id
                   ORDER BY epoch_ms NULLS FIRST, serial NULLS FIRST, type NULLS FIRST))
WHERE rn > 1 GROUP BY from_type, to_type""")

SESSION_TRACE_PATTERNS_SQL = _audit("""
SELECT pattern, count(*) AS sessions, count(DISTINCT node) AS hosts FROM (
  SELECT node, session_id,
         coalesce(string_agg(type, ' ' ORDER BY epoch_ms NULLS FIRST, serial NULLS FIRST,
                             type NULLS FIRST), '') AS pattern
  FROM span_ev GROUP BY node, session_id) GROUP BY pattern""")

CONCURRENT_SESSIONS_PEAK_SQL = _audit(f"""
, spans AS (
  SELECT node, session_id, min(epoch_ms) FILTER (WHERE type = 'USER_START') AS s,
         max(epoch_ms) FILTER (WHERE type = 'USER_END') AS e
  FROM (SELECT DISTINCT value, session_id, node, type, epoch_ms FROM ev
        WHERE session_id IS NOT NULL AND session_id <> '4294967295'
          AND type IN ('USER_START', 'USER_END'))
  GROUP BY node, session_id HAVING max(epoch_ms) FILTER (WHERE type = 'USER_END')
                                   > min(epoch_ms) FILTER (WHERE type = 'USER_START')),
marks AS (
  SELECT node, t, sum(d) AS d FROM (SELECT node, s AS t, 1 AS d FROM spans
                                    UNION ALL SELECT node, e AS t, -1 AS d FROM spans)
  GROUP BY node, t),
run AS (SELECT node, t, sum(d) OVER (PARTITION BY node ORDER BY t ROWS UNBOUNDED PRECEDING) AS open
        FROM marks),
best AS (SELECT node, max(open) AS peak FROM run GROUP BY node)
SELECT b.node, CAST(b.peak AS BIGINT) AS peak, {_ms('min(r.t)')} AS peak_at,
       (SELECT count(*) FROM spans s WHERE s.node IS NOT DISTINCT FROM b.node) AS sessions
FROM best b JOIN run r ON r.node IS NOT DISTINCT FROM b.node AND r.open = b.peak
GROUP BY b.node, b.peak""")

LOGIN_SESSION_ACTIVITY_SQL = _audit(f"""
, opened AS (
  SELECT DISTINCT value, node, username, epoch_ms, {_first_kv('ses=')} AS session_id FROM loadable),
work AS (
  SELECT node, session_id, count(*) FILTER (WHERE type = 'SYSCALL') AS commands,
         max(epoch_ms) FILTER (WHERE type = 'USER_END') AS e
  FROM (SELECT DISTINCT value, session_id, node, type, epoch_ms FROM ev
        WHERE type IN ('SYSCALL', 'USER_END') AND session_id IS NOT NULL)
  GROUP BY node, session_id)
SELECT o.node, o.session_id, o.username, {_ms('o.epoch_ms')} AS login_time,
       coalesce(w.commands, 0) AS commands, {_ms('w.e')} AS session_end
FROM opened o LEFT JOIN work w ON w.node = o.node AND w.session_id = o.session_id
WHERE o.session_id IS NOT NULL AND o.session_id <> '4294967295'""")

SUCCESSFUL_LOGINS_SQL = _audit("SELECT line_id, node, type, value FROM logins")

LOGIN_ATTRIBUTES_SQL = _audit('SELECT line_id, "from", username, ip, hostname FROM logins')

LOGIN_ROW_KEYS_SQL = _audit("SELECT line_id, row_key, epoch_ms, serial FROM keyed")

LOGIN_ROW_KEYS_COMPAT_SQL = _audit("""
SELECT line_id, node || '|' || type || '|' || key_time_compat AS row_key FROM compat
WHERE node IS NOT NULL AND epoch_sec IS NOT NULL AND key_time_compat IS NOT NULL""", _COMPAT)

LOGIN_LATEST_SQL = _audit("SELECT * FROM latest")

LOGIN_LATEST_COMPAT_SQL = _audit("""
SELECT row_key, "from", username, ip, hostname FROM (
  SELECT *, node || '|' || type || '|' || key_time_compat AS row_key FROM compat
  WHERE node IS NOT NULL AND epoch_sec IS NOT NULL AND key_time_compat IS NOT NULL
    AND "from" IS NOT NULL AND username IS NOT NULL AND ip IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY epoch_ms DESC, serial DESC, "from" DESC,
                           username DESC, ip DESC, hostname DESC) = 1""", _COMPAT)

LOGIN_FIRST_SQL = _audit("""
SELECT row_key, "from", username, ip, hostname FROM loadable
QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY epoch_ms, serial, "from", username, ip,
                           hostname) = 1""")

LOGIN_CELLS_SQL = _audit("""
SELECT row_key, 'log' AS family, 'from' AS qualifier, "from" AS value FROM latest
UNION ALL SELECT row_key, 'log', 'username', username FROM latest
UNION ALL SELECT row_key, 'log', 'ip', ip FROM latest
UNION ALL SELECT row_key, 'log', 'hostname', hostname FROM latest""")

LOGIN_REJECTS_SQL = _audit("""
SELECT line_id, value, reason FROM (
  SELECT line_id, value,
         CASE WHEN node IS NULL THEN 'no_node' WHEN epoch_sec IS NULL THEN 'no_time'
              WHEN "from" IS NULL THEN 'no_from' WHEN ip IS NULL THEN 'no_ip'
              WHEN username IS NULL THEN 'no_username' END AS reason
  FROM logins) WHERE reason IS NOT NULL""")

# Current wide rows of the exported login store.
STORE_CURRENT_CTE = """
store_cells AS (
  SELECT row_key, qualifier, value FROM login_store WHERE family = 'log'
  QUALIFY row_number() OVER (PARTITION BY row_key, qualifier ORDER BY written_at DESC, value DESC) = 1),
store_current AS (
  SELECT row_key, max(value) FILTER (WHERE qualifier = 'from') AS "from",
         max(value) FILTER (WHERE qualifier = 'username') AS username,
         max(value) FILTER (WHERE qualifier = 'ip') AS ip,
         max(value) FILTER (WHERE qualifier = 'hostname') AS hostname
  FROM store_cells GROUP BY row_key)
"""

LOGIN_STORE_CURRENT_SQL = "WITH " + STORE_CURRENT_CTE + "SELECT * FROM store_current"

USER_STORE_DRIFT_SQL = _audit("""
SELECT row_key, qualifier, stored, incoming FROM (
  SELECT s.row_key, 'from' AS qualifier, s."from" AS stored, i."from" AS incoming
  FROM store_current s JOIN latest i USING (row_key)
  UNION ALL SELECT s.row_key, 'username', s.username, i.username
  FROM store_current s JOIN latest i USING (row_key)
  UNION ALL SELECT s.row_key, 'ip', s.ip, i.ip FROM store_current s JOIN latest i USING (row_key)
  UNION ALL SELECT s.row_key, 'hostname', s.hostname, i.hostname
  FROM store_current s JOIN latest i USING (row_key))
WHERE stored IS DISTINCT FROM incoming""", STORE_CURRENT_CTE)

# The login job: this run's latest rows replace whole stored rows by key.
LOGIN_TABLE_JOB_SQL = _audit("""
SELECT * FROM latest
UNION ALL SELECT * FROM store_current WHERE row_key NOT IN (SELECT row_key FROM latest)""",
                             STORE_CURRENT_CTE)

LOGIN_TABLE_REDUCE_JOB_SQL = _audit("""
, first_rows AS (
  SELECT row_key, "from", username, ip, hostname FROM loadable
  QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY epoch_ms, serial, "from", username, ip,
                             hostname) = 1)
SELECT * FROM first_rows
UNION ALL SELECT * FROM store_current WHERE row_key NOT IN (SELECT row_key FROM first_rows)"""
                                    , STORE_CURRENT_CTE)

LOGIN_DOCUMENTS_SQL = _audit("""
SELECT line_id, line, node, "from", username, ip, key_time AS timestamp FROM logins
WHERE node IS NOT NULL AND epoch_sec IS NOT NULL AND "from" IS NOT NULL AND username IS NOT NULL
  AND ip IS NOT NULL""")

LOGIN_DOCUMENTS_COMPAT_SQL = _audit("""
SELECT line_id, line, node, "from", username, ip, key_time_compat AS timestamp FROM compat
WHERE node IS NOT NULL AND epoch_sec IS NOT NULL AND "from" IS NOT NULL AND username IS NOT NULL
  AND ip IS NOT NULL AND key_time_compat IS NOT NULL""", _COMPAT)

RAW_AND_LOGIN_DOCUMENTS_SQL = _audit("""
SELECT line_id, 'raw' AS kind, line, NULL::VARCHAR AS node, NULL::VARCHAR AS "from",
       NULL::VARCHAR AS username, NULL::VARCHAR AS ip, NULL::VARCHAR AS timestamp FROM audit
UNION ALL
SELECT line_id, 'login', line, node, "from", username, ip, key_time FROM logins
WHERE node IS NOT NULL AND epoch_sec IS NOT NULL AND "from" IS NOT NULL AND username IS NOT NULL
  AND ip IS NOT NULL""")

RAW_AND_LOGIN_DOCUMENT_JOB_SQL = _audit("""
SELECT 'audit' AS route, line, NULL::VARCHAR AS node, NULL::VARCHAR AS "from",
       NULL::VARCHAR AS username, NULL::VARCHAR AS ip, NULL::VARCHAR AS timestamp FROM audit
UNION ALL
SELECT 'audit', line, node, "from", username, ip, key_time FROM logins
WHERE node IS NOT NULL AND epoch_sec IS NOT NULL AND "from" IS NOT NULL AND username IS NOT NULL
  AND ip IS NOT NULL""")

AUDIT_LINE_DEDUP_SQL = """
SELECT min(line_id) AS line_id, arg_min(file, line_id) AS file,
       arg_min(timezone('UTC', received_at), line_id) AS received_at, value, count(*) AS copies
FROM audit_lines GROUP BY value"""

DUPLICATE_LINE_REPORT_SQL = """
SELECT value, count(*) AS copies, min(line_id) AS first_line_id,
       timezone('UTC', min(received_at)) AS first_received_at,
       timezone('UTC', max(received_at)) AS last_received_at
FROM audit_lines GROUP BY value HAVING count(*) >= 2"""

TOP_HOSTS_BY_LINES_SQL = _audit("""
SELECT CAST(row_number() OVER (ORDER BY lines DESC, node) AS INTEGER) AS rank, node, lines
FROM (SELECT node, count(*) AS lines FROM audit WHERE node IS NOT NULL GROUP BY node)
QUALIFY rank <= 10""")

EVENT_TYPE_COUNTS_HOURLY_SQL = _audit(f"""
SELECT node, type, {_sec('epoch_sec - epoch_sec % 3600')} AS hour, count(*) AS records
FROM (SELECT DISTINCT value, node, type, epoch_sec FROM audit
      WHERE type IS NOT NULL AND epoch_sec IS NOT NULL)
GROUP BY node, type, epoch_sec - epoch_sec % 3600""")

LATE_LINE_REPORT_SQL = _audit("""
SELECT node, CAST(received_at AS DATE) AS day, count(*) AS late_lines, max(delay) AS max_delay_seconds
FROM (SELECT node, received_at, (epoch_us(received_at) - epoch_ms * 1000) / 1e6 AS delay
      FROM audit WHERE epoch_ms IS NOT NULL)
WHERE delay > 3600 GROUP BY node, CAST(received_at AS DATE)""")

EXECUTED_PROGRAMS_PER_USER_SQL = _audit(f"""
SELECT node, auid, exe, count(*) AS executions, count(DISTINCT ses) AS sessions,
       {_ms('max(epoch_ms)')} AS last_seen
FROM (SELECT DISTINCT value, node, epoch_ms, {_first_kv('auid=')} AS auid,
             regexp_replace({_first_kv('exe=')}, '(?s)^"(.*)"$', '\\1') AS exe,
             {_first_kv('ses=')} AS ses
      FROM audit WHERE type = 'SYSCALL')
WHERE auid IS NOT NULL AND exe IS NOT NULL GROUP BY node, auid, exe""")

LOGINS_PER_USER_DAY_SQL = _audit(f"""
SELECT username, CAST({_sec('epoch_sec')} AS DATE) AS day, count(*) AS logins,
       count(DISTINCT node) AS hosts, count(DISTINCT ip) AS sources
FROM (SELECT DISTINCT value, username, epoch_sec, node, ip FROM logins
      WHERE username IS NOT NULL AND epoch_sec IS NOT NULL)
GROUP BY ALL""")

_FAILED = f"""
failed AS (
  SELECT DISTINCT value, node, epoch_sec, {_kv('tokens[13]')} AS ip, {_kv('tokens[16]')} AS user_name
  FROM audit WHERE {_UPPER} = 'USER_LOGIN' AND contains(line, 'res=failed') AND epoch_sec IS NOT NULL)
"""

FAILED_LOGINS_BY_SOURCE_HOUR_SQL = _audit(f"""
SELECT ip, {_sec('epoch_sec - epoch_sec % 3600')} AS hour, count(*) AS failures,
       count(DISTINCT node) AS hosts
FROM failed WHERE ip IS NOT NULL GROUP BY ip, epoch_sec - epoch_sec % 3600""", _FAILED)

BRUTE_FORCE_WINDOWS_SQL = _audit(f"""
SELECT ip, {_sec('w')} AS window_start, {_sec('w + 600')} AS window_end, count(*) AS failures,
       count(DISTINCT node) AS hosts, count(DISTINCT user_name) AS users
FROM (SELECT *, epoch_sec - epoch_sec % 600 AS w FROM failed WHERE ip IS NOT NULL)
GROUP BY ip, w HAVING count(*) >= 10""", _FAILED)

DISTINCT_USERS_PER_HOST_SQL = _audit("""
SELECT node, count(DISTINCT username) AS users, count(DISTINCT value) AS logins
FROM loadable GROUP BY node""")

NEW_SOURCE_FOR_USER_SQL = _audit(f"""
SELECT username, ip, {_ms('min(epoch_ms)')} AS first_seen,
       arg_min(node, {{'t': epoch_ms, 's': serial, 'n': node}}) AS first_host,
       count(DISTINCT value) AS logins
FROM loadable GROUP BY username, ip""")

GAP_SESSIONS_PER_USER_SQL = _audit(f"""
, l AS (SELECT DISTINCT value, username, epoch_ms, serial, node FROM loadable),
o AS (SELECT *, CASE WHEN lag(epoch_ms) OVER w IS NULL OR epoch_ms - lag(epoch_ms) OVER w > 1800000
                     THEN 1 ELSE 0 END AS st
      FROM l WINDOW w AS (PARTITION BY username ORDER BY epoch_ms, serial, node, value)),
b AS (SELECT *, sum(st) OVER (PARTITION BY username ORDER BY epoch_ms, serial, node, value
                              ROWS UNBOUNDED PRECEDING) AS burst FROM o)
SELECT username, {_ms('min(epoch_ms)')} AS burst_start, {_ms('max(epoch_ms)')} AS burst_end,
       count(*) AS logins, count(DISTINCT node) AS hosts
FROM b GROUP BY username, burst""")

LOGIN_VOLUME_SPIKES_SQL = _audit(f"""
, h AS (SELECT node, epoch_sec - epoch_sec % 3600 AS hs, count(*) AS c
        FROM (SELECT DISTINCT value, node, epoch_sec FROM loadable) GROUP BY ALL),
grid AS (SELECT node, unnest(generate_series(min(hs), max(hs), 3600)) AS hs FROM h GROUP BY node),
filled AS (SELECT g.node, g.hs, coalesce(h.c, 0) AS c FROM grid g LEFT JOIN h USING (node, hs)),
st AS (SELECT node, avg(c) AS mean, stddev_pop(c) AS sd FROM filled GROUP BY node)
SELECT h.node, {_sec('h.hs')} AS hour, h.c AS logins, st.mean AS mean, st.sd AS stddev,
       (h.c - st.mean) / st.sd AS z
FROM h JOIN st USING (node) WHERE h.c > st.mean + 3 * st.sd AND h.c >= 5""")

# ---------------------------------------------------------------------------
# Syslog envelopes.  DuckDB's JSON reader accepts duplicate keys and trailing
# commas, so those are checked explicitly at the two levels an envelope has.

_LEAVES = ["$.message", "$.extraData.ciid", "$.extraData.item", "$.extraData.hostname",
           "$.extraData.delivery", "$.extraData.vdc"]


def _any(template: str) -> str:
    return "(" + " OR ".join(template.format(p=p) for p in _LEAVES) + ")"


ENVELOPE_CTE = f"""
sys_parsed AS (
  SELECT timezone('UTC', received_at) AS received_at, value,
         CASE WHEN json_valid(value) AND NOT regexp_matches(value, ',\\s*[}}\\]]')
                   AND len(json_keys(value)) = len(list_distinct(json_keys(value)))
                   AND (json_type(value, '$.extraData') IS DISTINCT FROM 'OBJECT'
                        OR len(json_keys(value, '$.extraData'))
                           = len(list_distinct(json_keys(value, '$.extraData'))))
              THEN value::JSON END AS j
  FROM syslog_lines),
sys_checked AS (
  SELECT received_at, value,
         CASE WHEN j IS NULL THEN 'not_json'
              WHEN json_type(j) <> 'OBJECT' THEN 'not_object'
              WHEN {_any("coalesce(json_type(j, '{p}'), 'NULL') = 'NULL'")} THEN 'missing_field'
              WHEN {_any("json_type(j, '{p}') <> 'VARCHAR'")} THEN 'not_string'
              WHEN length(json_extract_string(j, '$.message')) < 16 THEN 'short_message' END AS reason,
         json_extract_string(j, '$.message') AS message,
         json_extract_string(j, '$.extraData.ciid') AS ciid,
         json_extract_string(j, '$.extraData.item') AS item,
         json_extract_string(j, '$.extraData.hostname') AS hostname,
         json_extract_string(j, '$.extraData.delivery') AS delivery,
         json_extract_string(j, '$.extraData.vdc') AS vdc
  FROM sys_parsed),
env AS (SELECT received_at, value, message, ciid, item, hostname, delivery, vdc FROM sys_checked
        WHERE reason IS NULL),
env_dated AS (
  SELECT *, CASE WHEN regexp_matches(message, '{{D}}') THEN try_strptime(
              printf('2026-%02d-%02d %s', list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug',
                                                          'Sep','Oct','Nov','Dec'],
                                                         regexp_extract(message, '{{D}}', 1)),
                     CAST(regexp_extract(message, '{{D}}', 2) AS INTEGER),
                     regexp_extract(message, '{{D}}', 3)),
              '%Y-%m-%d %H:%M:%S') END AS event_time
  FROM env),
docs AS (
  SELECT *, coalesce(strftime(event_time, '%Y-%m-%dT%H:%M:%S.000+0000'), '') AS timestamp FROM env_dated)
""".replace("{D}", r"^<\d{1,3}>(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) {1,2}(\d{1,2}) (\d{2}:\d{2}:\d{2})")


def _syslog(body: str, extra: str = "") -> str:
    return "WITH " + ENVELOPE_CTE + ("," + extra if extra else "") + body


SYSLOG_ENVELOPES_SQL = _syslog(
    "SELECT received_at, message, ciid, item, hostname, delivery, vdc FROM env")

SYSLOG_REJECTS_SQL = _syslog("SELECT received_at, value, reason FROM sys_checked WHERE reason IS NOT NULL")

SYSLOG_FLATTEN_SQL = _syslog("SELECT message, ciid, item, hostname, delivery, vdc FROM env")

SYSLOG_TIMESTAMPS_SQL = _syslog("SELECT message, timestamp FROM docs")

_C = r"^(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) {1,2}(\d{1,2}) (\d{1,2}):(\d{2})$"

SYSLOG_TIMESTAMPS_COMPAT_SQL = _syslog(f"""
SELECT message, coalesce(strftime(
  make_timestamp(1970, list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov',
                                      'Dec'], regexp_extract(s, '{_C}', 1)), 1, 0, 0, 0)
  + to_days(CAST(regexp_extract(s, '{_C}', 2) AS INTEGER) - 1)
  + to_hours(CASE CAST(regexp_extract(s, '{_C}', 3) AS INTEGER) WHEN 12 THEN 0
                ELSE CAST(regexp_extract(s, '{_C}', 3) AS INTEGER) END)
  + to_minutes(CAST(regexp_extract(s, '{_C}', 4) AS INTEGER)),
  '%Y-%m-%dT%H:%M:%S.000+0000'), '') AS timestamp
FROM (SELECT message, CASE WHEN regexp_matches(substr(message, 5, 12), '{_C}')
                            AND CAST(regexp_extract(substr(message, 5, 12), '{_C}', 3) AS INTEGER) <= 23
                           THEN substr(message, 5, 12) END AS s FROM env)""")

WRITE_ROUTED_DOCUMENTS_SQL = _syslog(
    "SELECT delivery AS route, message, ciid, item, hostname, delivery, timestamp, vdc FROM docs")

SYSLOG_DOCUMENT_JOB_SQL = WRITE_ROUTED_DOCUMENTS_SQL

SYSLOG_REDELIVERY_DEDUP_SQL = """
SELECT timezone('UTC', received_at) AS received_at, value, count(*) AS copies
FROM syslog_lines GROUP BY received_at, value"""

SYSLOG_PRIORITY_COUNTS_SQL = _syslog(r"""
SELECT delivery, CAST(pri // 8 AS INTEGER) AS facility, CAST(pri % 8 AS INTEGER) AS severity,
       count(*) AS docs
FROM (SELECT delivery, CAST(regexp_extract(message, '^<(\d{1,3})>', 1) AS INTEGER) AS pri FROM env
      WHERE regexp_matches(message, '^<\d{1,3}>'))
WHERE pri <= 191 GROUP BY ALL""")

SYSLOG_INGEST_LAG_SQL = _syslog("""
SELECT delivery, CAST(received_at AS DATE) AS day, count(*) AS docs, max(lag) AS max_lag_seconds,
       count(*) FILTER (WHERE lag > 3600) AS late_docs
FROM (SELECT DISTINCT received_at, value, delivery,
             CAST(epoch(date_trunc('second', received_at)) AS BIGINT)
               - CAST(epoch(event_time) AS BIGINT) AS lag
      FROM env_dated WHERE event_time IS NOT NULL)
GROUP BY delivery, CAST(received_at AS DATE)""")

_LOWER = "translate({c}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

SYSLOG_HOST_MISMATCH_SQL = _syslog(r"""
SELECT hostname, message_host, count(*) AS docs FROM (
  SELECT hostname, regexp_extract(message, '{H}', 1) AS message_host FROM env
  WHERE regexp_matches(message, '{H}'))
WHERE NOT ({h} = {m} OR starts_with({h}, {m} || '.'))
GROUP BY hostname, message_host""".replace(
    "{H}", r"^<\d{1,3}>(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) {1,2}\d{1,2} \d{2}:\d{2}:\d{2} ([^ ]+)")
    .replace("{h}", _LOWER.format(c="hostname")).replace("{m}", _LOWER.format(c="message_host")))

DELIVERY_VOLUME_DAILY_SQL = _syslog("""
SELECT delivery, CASE WHEN timestamp <> '' THEN CAST(substr(timestamp, 1, 10) AS DATE) END AS day,
       count(*) AS docs, sum(length(message)) AS bytes
FROM docs GROUP BY ALL""")

_SUDO = r"(?s)^([^ ]+) : TTY=.*? ; PWD=.*? ; USER=([^ ]+) ; COMMAND=(.*)$"

SUDO_COMMANDS_PER_USER_SQL = _syslog(f"""
SELECT regexp_extract(body, '{_SUDO}', 1) AS user, regexp_extract(body, '{_SUDO}', 2) AS target,
       regexp_extract(body, '{_SUDO}', 3) AS command, count(*) AS runs,
       count(DISTINCT {_LOWER.format(c='hostname')}) AS hosts, min(received_at) AS first_received
FROM (SELECT DISTINCT received_at, value, message,
             hostname, substr(message, strpos(message, ']: ') + 3) AS body
      FROM env WHERE item = 'sudo' AND strpos(message, ']: ') > 0)
WHERE regexp_matches(body, '{_SUDO}') GROUP BY ALL""")

_SSHD_ACCEPT = r"^[^\[]*\[\d+\]: Accepted [^ ]+ for ([^ ]+) from ([^ ]+) port "

AUDIT_SYSLOG_LOGIN_MATCH_SQL = _audit(f"""
, sshd AS (
  SELECT DISTINCT received_at, value, message, hostname, event_time,
         regexp_extract(message, '{_SSHD_ACCEPT}', 1) AS user_name,
         regexp_extract(message, '{_SSHD_ACCEPT}', 2) AS src
  FROM env_dated WHERE item = 'sshd' AND event_time IS NOT NULL
    AND regexp_matches(message, '{_SSHD_ACCEPT}')),
al AS (SELECT DISTINCT value, node, serial, username, ip, epoch_sec FROM loadable)
SELECT al.node, al.serial, al.username, al.ip, {_sec('al.epoch_sec')} AS login_time,
       count(s.message) AS matches
FROM al LEFT JOIN sshd s
  ON s.user_name = al.username AND s.src = al.ip
 AND {_LOWER.format(c='s.hostname')} = {_LOWER.format(c='al.node')}
 AND epoch(s.event_time) - al.epoch_sec BETWEEN 0 AND 5
GROUP BY al.value, al.node, al.serial, al.username, al.ip, al.epoch_sec""",
                                      ENVELOPE_CTE)

# ---------------------------------------------------------------------------
# Sales lines.

_SALES_NAMES = ["transaction_date", "product", "price", "payment_type", "name", "city", "state",
                "country", "account_created", "last_login", "latitude", "longitude"]
_SD = r"^(\d{1,2})/(\d{1,2})/(\d{2}) (\d{1,2}):(\d{2})$"


def _sales_date(col: str) -> str:
    parts = [f"CAST(regexp_extract({col}, '{_SD}', {i}) AS INTEGER)" for i in range(1, 6)]
    return (f"coalesce(strftime(CASE WHEN regexp_matches({col}, '{_SD}') THEN try_strptime(printf("
            f"'20%02d-%02d-%02d %02d:%02d', {parts[2]}, {parts[1]}, {parts[0]}, {parts[3]}, {parts[4]}),"
            f" '%Y-%m-%d %H:%M') END, '%Y-%m-%dT%H:%M:00.000+0000'), '')")


SALES_CTE = """
sales_split AS (
  SELECT line_id, file, value, string_split(regexp_replace(value, ',+$', ''), ',') AS f
  FROM sales_lines),
sales_docs AS (
  SELECT line_id, """ + ", ".join(f"f[{i + 1}] AS {n}" for i, n in enumerate(_SALES_NAMES)) + """
  FROM sales_split WHERE len(f) >= 12)
"""

SALES_DOCUMENTS_SQL = "WITH " + SALES_CTE + "SELECT * FROM sales_docs"

SALES_REJECTS_SQL = ("WITH " + SALES_CTE
                     + "SELECT line_id, file, value, CAST(len(f) AS INTEGER) AS fields FROM sales_split"
                       " WHERE len(f) < 12")

_SALES_DATED = ", ".join(_sales_date(n) + f" AS {n}" if n in ("transaction_date", "account_created") else n
                         for n in _SALES_NAMES)

SALES_DATES_SQL = "WITH " + SALES_CTE + f"SELECT line_id, {_SALES_DATED} FROM sales_docs"

SALES_DOCUMENT_JOB_SQL = "WITH " + SALES_CTE + f"SELECT 'sales' AS route, line_id, {_SALES_DATED} FROM sales_docs"

# ---------------------------------------------------------------------------
# Job outputs.

_GOOD_EV = f"""
, good_ev AS (
  SELECT ev.* FROM ev JOIN audit a USING (line_id)
  WHERE a.type IS NOT NULL
    AND len(list_filter(a.tokens, lambda t: contains(t, 'ses=') AND {_kv('t')} IS NULL)) = 0)
"""

SESSION_TRACE_JOB_SQL = _audit(_GOOD_EV + """
SELECT session_id,
       ' ' || string_agg(type, ' ' ORDER BY epoch_ms NULLS FIRST, serial NULLS FIRST, type NULLS FIRST)
         AS events
FROM good_ev WHERE session_id IS NOT NULL GROUP BY session_id""")

WRITE_SESSION_TEXT_SQL = _audit("""
SELECT session_id || chr(9) || ' '
       || string_agg(type, ' ' ORDER BY epoch_ms NULLS FIRST, serial NULLS FIRST, type NULLS FIRST) AS line
FROM ev WHERE session_id IS NOT NULL AND type IS NOT NULL GROUP BY session_id""")

STRUCTURED_AUDIT_TABLE_SQL = _audit(f"""
SELECT line_id, received_at, node, type, {_ms('epoch_ms')} AS event_time, serial,
       {_first_kv('auid=')} AS auid, {_first_kv('ses=')} AS ses,
       regexp_replace({_first_kv('res=')}, '''$', '') AS res
FROM audit WHERE type IS NOT NULL""")

STRUCTURED_SYSLOG_TABLE_SQL = _syslog(r"""
SELECT received_at, message, ciid, item, hostname, delivery, vdc, event_time,
       TRY_CAST(nullif(regexp_extract(message, '^<(\d+)>', 1), '') AS INTEGER) AS pri
FROM (SELECT DISTINCT ON (received_at, value) * FROM env_dated)""")

FAILED_THEN_SUCCESS_SQL = _audit(f"""
, s AS (SELECT DISTINCT value, node, username, ip, epoch_sec, epoch_ms FROM loadable),
f AS (SELECT DISTINCT value, node, epoch_sec, epoch_ms, {_kv('tokens[13]')} AS ip, {_kv('tokens[16]')} AS user_name
      FROM audit WHERE {_UPPER} = 'USER_LOGIN' AND contains(line, 'res=failed') AND epoch_sec IS NOT NULL)
SELECT s.username, s.ip, s.node, {_ms('s.epoch_ms')} AS login_time, count(*) AS failures,
       count(DISTINCT f.node) AS hosts_tried, {_sec('min(f.epoch_sec)')} AS first_failure
FROM s JOIN f ON f.ip = s.ip AND f.user_name = s.username
 AND f.epoch_ms >= s.epoch_ms - 600000 AND f.epoch_ms < s.epoch_ms
GROUP BY s.value, s.node, s.username, s.ip, s.epoch_ms HAVING count(*) >= 3""")


LOGIN_STORE_RECONCILIATION_SQL = f"""
WITH l AS ({LOGIN_LATEST_SQL}), s AS ({LOGIN_STORE_CURRENT_SQL}),
b AS (SELECT coalesce(l.row_key, s.row_key) AS k, l.row_key IS NOT NULL AS in_l, s.row_key IS NOT NULL AS in_s,
             l."from" IS NOT DISTINCT FROM s."from" AND l.username IS NOT DISTINCT FROM s.username
             AND l.ip IS NOT DISTINCT FROM s.ip AND l.hostname IS NOT DISTINCT FROM s.hostname AS equal
      FROM l FULL JOIN s ON l.row_key = s.row_key)
SELECT split_part(k, '|', 1) AS node,
       CASE WHEN regexp_matches(k, '\\|[0-9]{{1,10}}$')
            THEN CAST(to_timestamp(CAST(split_part(k, '|', -1) AS BIGINT)) AT TIME ZONE 'UTC' AS DATE) END AS day,
       count(*) FILTER (WHERE in_l AND in_s AND equal) AS same, count(*) FILTER (WHERE in_l AND in_s AND NOT equal) AS different,
       count(*) FILTER (WHERE NOT in_s) AS not_stored, count(*) FILTER (WHERE NOT in_l) AS only_stored
FROM b GROUP BY ALL
"""

SYSLOG_MESSAGE_TEMPLATES_SQL = _syslog(r"""
SELECT item, regexp_replace(CASE WHEN contains(message, ': ') THEN substr(message, instr(message, ': ') + 2) ELSE message END,
                            '[^ \t\r\n]*[0-9][^ \t\r\n]*', '*', 'g') AS template,
       count(*) AS messages, count(DISTINCT """ + _LOWER.format(c="hostname") + """) AS hosts,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM (SELECT DISTINCT received_at, value, item, message, hostname FROM env) GROUP BY ALL
""")

DOCUMENT_INDEX_JOB_SQL = _syslog("""
SELECT 'audits/' || delivery AS resource, message, ciid, item, hostname, delivery, timestamp, vdc
FROM (SELECT DISTINCT received_at, value, message, ciid, item, hostname, delivery, timestamp, vdc FROM docs)
""")

SESSION_TRACE_STREAM_BY_HOST_SQL = _audit(_GOOD_EV + """
SELECT node, session_id,
       ' ' || string_agg(type, ' ' ORDER BY epoch_ms NULLS FIRST, serial NULLS FIRST, type NULLS FIRST) AS events,
       count(*) AS event_count
FROM good_ev WHERE session_id IS NOT NULL AND session_id <> '4294967295' GROUP BY node, session_id""")

SILENT_HOST_PERIODS_SQL = """
WITH seen AS (SELECT nullif(regexp_extract(value, '^node=([^ ]+) ', 1), '') AS node, timezone('UTC', received_at) AS received FROM audit_lines),
gaps AS (SELECT node, received, lead(received) OVER (PARTITION BY node ORDER BY received) AS next, (SELECT max(received) FROM seen) AS ending
         FROM seen WHERE node IS NOT NULL)
SELECT node, received AS silent_from, next AS silent_until, (epoch_us(coalesce(next, ending)) - epoch_us(received)) / 1e6 AS silent_seconds
FROM gaps WHERE coalesce(next, ending) - received >= INTERVAL 6 HOUR"""


def _named(name: str) -> str:
    """SQL for a field by its name, without one pair of double quotes."""
    token = f"list_filter(tokens, lambda t: starts_with(t, '{name}='))[1]"
    return f"regexp_replace(substr({token}, {len(name) + 2}), '(?s)^\"(.*)\"$', '\\1')"


LOGIN_REPAIR_JOB_SQL = _audit(f"""
, named AS (
  SELECT {_named('type')} AS type, nullif({_named('hostname')}, '') AS "from", nullif({_named('addr')}, '') AS ip, nullif({_named('node')}, '') AS hostname,
         coalesce(nullif({_named('username')}, ''), nullif({_named('AUID')}, ''), nullif({_named('acct')}, '')) AS username,
         list_filter(tokens, lambda t: regexp_full_match(t, '{_HEADER}'))[1] AS header
  FROM audit_tok WHERE contains(line, 'res=success')),
right_rows AS (
  SELECT hostname || '|' || type || '|' || regexp_extract(header, '{_HEADER}', 1) AS row_key, "from", username, ip, hostname
  FROM named WHERE header IS NOT NULL AND {_UPPER} = 'USER_LOGIN' AND "from" IS NOT NULL AND username IS NOT NULL AND ip IS NOT NULL AND hostname IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY regexp_extract(header, '{_HEADER}', 2) DESC,
                             CAST(regexp_extract(header, '{_HEADER}', 3) AS HUGEINT) DESC, "from" DESC, username DESC, ip DESC) = 1),
loaded AS (SELECT * FROM latest UNION ALL SELECT * FROM store_current WHERE row_key NOT IN (SELECT row_key FROM latest)),
cells AS (
  SELECT r.row_key, unnest(['from', 'username', 'ip', 'hostname']) AS qualifier,
         unnest([l."from", l.username, l.ip, l.hostname]) AS loaded, unnest([r."from", r.username, r.ip, r.hostname]) AS corrected
  FROM right_rows r LEFT JOIN loaded l ON l.row_key = r.row_key)
SELECT * FROM cells WHERE loaded IS DISTINCT FROM corrected""", STORE_CURRENT_CTE)

LOGIN_CHAIN_ORIGINS_SQL = "WITH RECURSIVE " + AUDIT_CTE + f"""
, one AS (
  SELECT node, epoch_ms, serial, "from", username, ip FROM loadable
  QUALIFY row_number() OVER (PARTITION BY node, epoch_ms, serial ORDER BY "from" DESC, username DESC, ip DESC) = 1),
linked AS (
  SELECT a.*, b.node AS p_node, b.epoch_ms AS p_ms, b.serial AS p_serial
  FROM one a LEFT JOIN one b ON a."from" = b.node AND a.username = b.username AND b.epoch_ms < a.epoch_ms AND b.epoch_ms >= a.epoch_ms - 86400000
  QUALIFY row_number() OVER (PARTITION BY a.node, a.epoch_ms, a.serial ORDER BY b.epoch_ms DESC NULLS LAST, b.serial DESC) = 1),
chain AS (
  SELECT node, epoch_ms, serial, username, 0::BIGINT AS hops, node AS o_node, epoch_ms AS o_ms, "from" AS o_from, ip AS o_ip FROM linked WHERE p_ms IS NULL
  UNION ALL
  SELECT l.node, l.epoch_ms, l.serial, l.username, c.hops + 1, c.o_node, c.o_ms, c.o_from, c.o_ip
  FROM chain c JOIN linked l ON l.p_node = c.node AND l.p_ms = c.epoch_ms AND l.p_serial = c.serial)
SELECT node, {_ms('epoch_ms')} AS login_time, serial, username, hops, o_node AS origin_node, {_ms('o_ms')} AS origin_time,
       o_from AS origin_from, o_ip AS origin_ip FROM chain"""

LAST_ROOT_COMMAND_BEFORE_ERROR_SQL = _syslog(f"""
, once AS (
  SELECT DISTINCT received_at, value, message, item, event_time, {_LOWER.format(c='hostname')} AS host,
         TRY_CAST(regexp_extract(message, '^<(\\d{{1,3}})>', 1) AS INTEGER) AS pri
  FROM env_dated WHERE event_time IS NOT NULL),
commands AS (
  SELECT host, event_time, received_at, regexp_extract(body, '{_SUDO}', 1) AS user_name, regexp_extract(body, '{_SUDO}', 3) AS command
  FROM (SELECT *, substr(message, strpos(message, ']: ') + 3) AS body FROM once WHERE item = 'sudo' AND strpos(message, ']: ') > 0)
  WHERE regexp_matches(body, '{_SUDO}') AND regexp_extract(body, '{_SUDO}', 2) = 'root'),
errors AS (SELECT *, row_number() OVER () AS n FROM once WHERE pri <= 191 AND pri % 8 <= 3)
SELECT e.host, e.event_time AS error_time, e.item, e.message, c.user_name AS "user", c.command, c.event_time AS command_time,
       CAST(epoch(e.event_time) - epoch(c.event_time) AS BIGINT) AS seconds_since
FROM errors e LEFT JOIN commands c ON c.host = e.host AND c.event_time < e.event_time
QUALIFY row_number() OVER (PARTITION BY e.n ORDER BY c.event_time DESC NULLS LAST, c.received_at DESC, c.user_name DESC, c.command DESC) = 1""")

_TIMELINE_HEADER = r"^msg=audit\(([0-9]{1,10})\.([0-9]{3}):([0-9]+)\):$"

HOST_TIMELINE_JOB_SQL = _audit(f"""
, shipped AS (
  SELECT value, min(received_at) AS received_at, any_value(tokens) AS tokens,
         list_filter(any_value(tokens), lambda t: regexp_full_match(t, '{_TIMELINE_HEADER}'))[1] AS header
  FROM audit_tok GROUP BY value),
entries AS (
  SELECT {_LOWER.format(c="nullif(regexp_extract(value, '^node=([^ ]+) ', 1), '')")} AS host, 'audit' AS source, value AS text, received_at,
         substr(list_filter(tokens, lambda t: starts_with(t, 'type='))[1], 6) AS kind,
         TRY_CAST(regexp_extract(header, '{_TIMELINE_HEADER}', 3) AS HUGEINT) AS number,
         make_timestamp(TRY_CAST(regexp_extract(header, '{_TIMELINE_HEADER}', 1) AS BIGINT) * 1000000
                        + TRY_CAST(regexp_extract(header, '{_TIMELINE_HEADER}', 2) AS BIGINT) * 1000) AS happened
  FROM shipped
  UNION ALL
  SELECT {_LOWER.format(c='hostname')}, 'syslog', message, received_at, item, NULL, event_time
  FROM (SELECT DISTINCT ON (received_at, value) * FROM env_dated))
SELECT host, row_number() OVER (PARTITION BY host ORDER BY coalesce(happened, received_at), source, number NULLS FIRST, text, received_at, kind NULLS FIRST) AS position,
       coalesce(happened, received_at) AS event_time, happened IS NOT NULL AS dated, source, kind, text
FROM entries""", ENVELOPE_CTE)

SALES_REVENUE_REPORT_SQL = "WITH " + SALES_CTE + f"""
, sales AS (
  SELECT substr(transaction_date, 1, 10) AS day, country, product, CAST(price AS DECIMAL(14, 2)) AS price, name
  FROM (SELECT DISTINCT s.value, d.* EXCLUDE (line_id) FROM (SELECT line_id, {_SALES_DATED} FROM sales_docs) d JOIN sales_split s USING (line_id))
  WHERE regexp_full_match(price, '-?[0-9]{{1,12}}(\\.[0-9]{{1,2}})?'))
SELECT day, country, product, count(*) AS sales, CAST(sum(price) AS DECIMAL(24, 2)) AS revenue, count(DISTINCT name) AS buyers
FROM sales GROUP BY CUBE (day, country, product)"""
