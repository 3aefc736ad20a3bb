"""DuckDB SQL pieces shared by the reference queries that test the jobs.

The reference queries restate each job's result in plain SQL over the same
tables; they are used only to check the Spark plans.
"""

# Event time: ISO local date-time, optional fraction (kept to microseconds)
# and an ignored 'Z' or '+hh:mm' suffix; anything else is NULL.
EVENT_TIME_SQL = (
    r"CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|\+\d{2}:\d{2})?') "
    r"THEN try_strptime(regexp_extract(timestamp, '^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?)', 1), "
    r"['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S']) END"
)

# Newest version first within an entity key.
VERSION_ORDER_SQL = (
    f"{EVENT_TIME_SQL} DESC NULLS LAST, event_id DESC NULLS LAST, data DESC NULLS LAST, timestamp DESC NULLS LAST"
)

# Every event_log row with its rank within its entity key.
RANKED_EVENTS_CTE = f"""ranked AS (
  SELECT event_id, timestamp, domain, event_type, data,
         row_number() OVER (PARTITION BY domain, event_type, data.id ORDER BY {VERSION_ORDER_SQL}) AS rn
  FROM event_log)"""

# The newest version of each entity key, with its event time.
KEPT_EVENTS_CTE = f"""{RANKED_EVENTS_CTE},
kept AS (
  SELECT event_id, timestamp, domain, event_type, data, {EVENT_TIME_SQL} AS et
  FROM ranked WHERE rn = 1)"""
