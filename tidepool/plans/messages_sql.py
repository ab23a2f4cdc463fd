"""Reference SQL (DuckDB dialect) for the message and change-log jobs."""

# Person payloads: a JSON object; id absent, null, a JSON integer within 64 bits or a string of
# one; name a string, null or absent.
DECODED_PERSONS = r"""
raw AS (
  SELECT "partition", "offset", "timestamp", value, json_valid(value) AS valid_json
  FROM person_messages WHERE value IS NOT NULL
), typed AS (
  SELECT *, CASE WHEN valid_json THEN json_type(value) END AS t,
         CASE WHEN valid_json THEN json_type(value, '$.id') END AS tid,
         CASE WHEN valid_json THEN json_type(value, '$.name') END AS tn,
         CASE WHEN valid_json THEN json_extract_string(value, '$.id') END AS id_text
  FROM raw
), decoded AS (
  SELECT *, CASE WHEN tid IN ('BIGINT', 'UBIGINT') OR (tid = 'VARCHAR' AND regexp_full_match(id_text, '[+-]?[0-9]+'))
                 THEN TRY_CAST(id_text AS BIGINT) END AS id,
         CASE WHEN tn = 'VARCHAR' THEN json_extract_string(value, '$.name') END AS name
  FROM typed
), persons AS (
  SELECT * FROM decoded
  WHERE t = 'OBJECT' AND (tid IS NULL OR tid = 'NULL' OR id IS NOT NULL) AND (tn IS NULL OR tn IN ('NULL', 'VARCHAR'))
)"""

ACCEPTED_PERSON_ROWS = f'WITH {DECODED_PERSONS} SELECT "partition", "offset", id, name FROM persons'

PERSON_ID_NAME_ROWS = f"WITH {DECODED_PERSONS} SELECT id, name FROM persons"

DISTINCT_PERSON_IDS = f"""WITH {DECODED_PERSONS}
SELECT DISTINCT CAST(id AS VARCHAR) AS "ID" FROM decoded WHERE t = 'OBJECT' AND id IS NOT NULL"""

LATEST_NAME_PER_ID = f"""WITH {DECODED_PERSONS}
SELECT CAST(id AS VARCHAR) AS "ID", arg_max_null(name, struct_pack(ts := "timestamp", pa := "partition", o := "offset")) AS name
FROM persons WHERE id IS NOT NULL GROUP BY id"""

MESSAGE_VALUES = 'SELECT "partition", "offset", value FROM person_messages'

CHANGES = r"""
env AS (
  SELECT "partition", "offset", value FROM change_events WHERE value IS NOT NULL
), changes AS (
  SELECT "partition", "offset", json_extract_string(value, '$.op') AS op,
         TRY_CAST(json_extract_string(value, '$.before.id') AS BIGINT) AS before_id,
         json_extract_string(value, '$.before.name') AS before_name,
         TRY_CAST(json_extract_string(value, '$.after.id') AS BIGINT) AS after_id,
         json_extract_string(value, '$.after.name') AS after_name,
         json_extract_string(value, '$.source.db') AS db, json_extract_string(value, '$.source.table') AS "table",
         json_extract_string(value, '$.source.file') AS file,
         TRY_CAST(json_extract_string(value, '$.source.pos') AS BIGINT) AS pos
  FROM env
), keyed AS (
  SELECT *, CASE WHEN op = 'd' THEN coalesce(before_id, after_id) ELSE coalesce(after_id, before_id) END AS id
  FROM changes
), last AS (
  SELECT db, "table", id,
         arg_max(struct_pack(op := op, name := after_name),
                 struct_pack(f := file, p := pos, pa := "partition", o := "offset")) AS e
  FROM keyed GROUP BY db, "table", id
)"""

USER_TABLE_CHANGES = f"""WITH {CHANGES}
SELECT "partition", "offset", op, before_id, before_name, after_id, after_name, db, "table", file, pos
FROM changes WHERE regexp_full_match(db, 'app') AND regexp_full_match(db || '.' || "table", 'app\\.user')"""

LIVE_USERS = f"""WITH {CHANGES}
SELECT id, e.name AS name FROM last WHERE db = 'app' AND "table" = 'user' AND e.op <> 'd'"""

LIVE_ROWS_OF_ALL_TABLES = f"""WITH {CHANGES}
SELECT db, "table", id, e.name AS name FROM last WHERE e.op <> 'd'"""

USER_ROW_VERSIONS = f"""WITH {CHANGES}, events AS (
  SELECT k.*, k.op <> 'd' AS alive, CASE WHEN k.op <> 'd' THEN k.after_name END AS name,
         TRY_CAST(json_extract_string(e.value, '$.source.ts_ms') AS BIGINT) AS ts
  FROM keyed k JOIN env e ON e."partition" = k."partition" AND e."offset" = k."offset"
  WHERE k.db = 'app' AND k."table" = 'user'
), marked AS (
  SELECT *, coalesce(lag(alive) OVER w, false) AS was_alive, lag(name) OVER w AS was_named
  FROM events WINDOW w AS (PARTITION BY id ORDER BY file, pos, "partition", "offset")
), starts AS (
  SELECT *, lead(ts) OVER w AS until, count(*) FILTER (alive) OVER w AS version FROM marked
  WHERE alive <> was_alive OR name IS DISTINCT FROM was_named
  WINDOW w AS (PARTITION BY id ORDER BY file, pos, "partition", "offset")
)
SELECT id, version, name, ts AS valid_from, until AS valid_to FROM starts WHERE alive"""


INVOICES_AT_END_OF_DAY = r"""
WITH events AS (
  SELECT value ->> '$.op' AS op, (CASE WHEN value ->> '$.op' = 'd' THEN value ->> '$.before.id' ELSE value ->> '$.after.id' END)::bigint AS id,
         coalesce((value ->> '$.after.amount')::decimal(20, 4), 0) AS amount, (value ->> '$.source.ts_ms')::bigint // 86400000 AS d,
         {'f': value ->> '$.source.file', 'p': (value ->> '$.source.pos')::bigint, 'pa': "partition", 'o': "offset"} AS place
  FROM change_events WHERE value ->> '$.source.db' = 'billing' AND value ->> '$.source.table' = 'invoice'
), days AS (SELECT DISTINCT d FROM events WHERE op <> 'r'),
states AS (SELECT days.d, id, arg_max({'op': op, 'amount': amount}, place) AS s FROM days JOIN events ON events.d <= days.d GROUP BY days.d, id)
SELECT DATE '1970-01-01' + d::int AS day, count(*) FILTER (s.op <> 'd') AS invoices,
       coalesce(sum(s.amount) FILTER (s.op <> 'd'), 0)::double AS amount
FROM states GROUP BY d"""
