"""Shared DuckDB SQL fragments used to build each query's SQL equivalent."""

VALID_TIME_RANGE = "BETWEEN 0 AND 253402300799999"

# Match the longest valid prefix of a hex-encoded UTF-8 sequence, or else a single byte.
# Each match decodes to one character or one U+FFFD.
_UTF8_CONTINUATION = "(?:[89AB].)"
_UTF8_SEQUENCE = (
    f"(?:C[2-9A-F]|D.){_UTF8_CONTINUATION}|(?:E0[AB].|ED[89].|E[1-9ABCEF]{_UTF8_CONTINUATION}){_UTF8_CONTINUATION}?"
    f"|(?:F0[9AB].|F48.|F[123]{_UTF8_CONTINUATION}){_UTF8_CONTINUATION}{{0,2}}|.."
)
TEXT = f"""coalesce(try(decode(payload)), array_to_string(list_transform(
    regexp_extract_all(hex(payload), '{_UTF8_SEQUENCE}'),
    lambda part: coalesce(try(decode(unhex(part))), chr(65533))), ''))"""

OUTCOME = """CASE WHEN NOT has_routing_key THEN 'not_configured'
    WHEN error_text IS NOT NULL OR http_status IS NULL THEN 'transport_error'
    WHEN http_status >= 300 THEN 'http_error' ELSE 'sent' END"""


def day(epoch_ms: str) -> str:
    """Return SQL that converts epoch milliseconds to a UTC date."""
    return f"(DATE '1970-01-01' + (({epoch_ms}) // 86400000)::INT)"


def day_label(epoch_ms: str) -> str:
    """Return SQL that formats epoch milliseconds as a UTC date string, or ``unknown`` if null or out of range."""
    return f"CASE WHEN {epoch_ms} {VALID_TIME_RANGE} THEN {day(epoch_ms)}::VARCHAR ELSE 'unknown' END"


def json_integer(field: str) -> str:
    """Return SQL that parses a ``doc`` field as an integer, from a number (truncated) or optionally signed digits."""
    value = f"(doc ->> '$.{field}')"
    return rf"""CASE WHEN json_type(doc, '$.{field}') = 'DOUBLE' THEN try_cast(trunc({value}::DOUBLE) AS BIGINT)
        WHEN regexp_full_match({value}, '\s*[+-]?[0-9]+\s*') THEN try_cast({value} AS BIGINT) END"""


def extract_alert_count(alert: str) -> str:
    """Return SQL that extracts the event count from an alert message."""
    return f"try_cast(regexp_extract({alert}, '^missing_event, count: ([0-9]{{1,12}})$', 1) AS BIGINT)"


def decoded(topic: str) -> str:
    """Return a subquery over ``topic`` adding arrival ``ms``, payload ``text`` and, for JSON objects, ``doc``."""
    return f"""(
        SELECT *, CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS doc
        FROM (SELECT *, epoch_us(arrived_at) // 1000 AS ms, {TEXT} AS text FROM {topic}))"""


def runs(source: str, keys: str = "key", gap: str = "t", also: str = "") -> str:
    """Return a subquery that sessionizes ``source`` by ``ms``, starting a new run after gaps longer than ``gap``."""
    return f"""(
        SELECT {keys}, min(ms) AS first_ms, max(ms) AS last_ms, max(ms + {gap}) AS deadline, count(*) AS n {also}
        FROM (SELECT *, sum(starts) OVER (PARTITION BY {keys} ORDER BY ms) AS run
              FROM (SELECT *, coalesce(ms - lag(ms) OVER (PARTITION BY {keys} ORDER BY ms) > {gap}, TRUE)::INT AS starts
                    FROM {source}))
        GROUP BY {keys}, run)"""


def quantile(value: str, percent: int) -> str:
    """Return a SQL aggregate for the nearest-rank percentile: the value at rank ``ceil(percent / 100 * n)``."""
    return f"list_sort(list({value}))[(count({value}) * {percent} + 99) // 100]"


ALERT_COLUMNS = "key, 'missing_event, count: ' || n AS alert, deadline AS timestamp"

# The parsed timestamp field of ``doc`` (``stated``), if it is in range and was a number or a digits-only string.
SEND_TIME = f"""CASE WHEN stated {VALID_TIME_RANGE} AND (json_type(doc, '$.timestamp') <> 'VARCHAR'
    OR regexp_full_match(doc ->> '$.timestamp', '[0-9]+')) THEN stated END"""

# Event records enriched with their key, sender settings, threshold ``t`` and timestamps.
RECORDS = f"""(
    SELECT *, coalesce(sender, 'all') AS key,
           CASE WHEN threshold_ms > 0 AND key <> 'all' THEN threshold_ms ELSE 30 END AS t,
           doc ->> '$.type' AS type, {SEND_TIME} AS send_ms,
           CASE WHEN ts BETWEEN -62135596800000 AND 253402300799999 THEN ts END AS declared_ms
    FROM (SELECT *, {json_integer("timestamp")} AS stated,
                 CASE WHEN json_type(doc, '$.ts') = 'BOOLEAN' THEN ((doc ->> '$.ts') = 'true')::BIGINT
                      ELSE {json_integer("ts")} END AS ts
          FROM {decoded("event_topic")})
    LEFT JOIN senders USING (sender))"""
NAMED = f"(SELECT * FROM {RECORDS} WHERE sender IS NOT NULL)"
NOW = "(SELECT max(epoch_us(arrived_at)) // 1000 FROM event_topic)"
GAPS = f"(SELECT *, ms - lag(ms) OVER (PARTITION BY sender ORDER BY ms) AS gap FROM {NAMED} QUALIFY gap IS NOT NULL)"
SENDER_RUNS = runs(NAMED, "sender, service")

PARSED_EVENTS = f"""(
    SELECT record_id, sender, coalesce(type, '') AS type, coalesce(doc ->> '$.message', '') AS message,
           coalesce(stated, -1) AS timestamp
    FROM {RECORDS} WHERE doc IS NOT NULL)"""
PARSED_ALERTS = f"""(
    SELECT record_id, arrived_at, doc ->> '$.key' AS key, doc ->> '$.alert' AS alert,
           {json_integer("timestamp")} AS timestamp, {extract_alert_count("doc ->> '$.alert'")} AS event_count
    FROM {decoded("alert_topic")} WHERE doc IS NOT NULL)"""
BOTH_TOPICS = f"""(
    SELECT 'events' AS topic, * EXCLUDE (sender) FROM {decoded("event_topic")}
    UNION ALL SELECT 'alerts', * FROM {decoded("alert_topic")})"""

DISTINCT_ALERTS = f"""(
    SELECT alert_key AS key, timestamp_ms AS ms, max({extract_alert_count("alert")}) AS stated
    FROM alert_store WHERE alert_key IS NOT NULL AND timestamp_ms {VALID_TIME_RANGE} GROUP BY ALL)"""
CALLS = f"(SELECT DISTINCT *, epoch_us(called_at) // 1000 AS called_ms, {OUTCOME} AS outcome FROM webhook_calls)"
