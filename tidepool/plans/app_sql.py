"""Reference SQL (DuckDB dialect) for the app-event jobs over ``app_events`` and ``products``."""

STARTUP_PAIRS = """
pairs AS (
  SELECT e.id, e.os, coalesce(e.nu, 0) AS nu, e.uid
  FROM app_events e JOIN products p ON e.id = p.access_id
  WHERE e.event = 'startup'
)"""

STARTUP_COUNTS_PER_OS_AND_FLAG = f"""WITH {STARTUP_PAIRS}
SELECT os, nu, count(*) AS count, coalesce(os, 'null') || CAST(nu AS VARCHAR) AS field,
       CAST(count(*) AS VARCHAR) AS value
FROM pairs GROUP BY os, nu"""

RUNNING_STARTUP_COUNTS = f"""WITH {STARTUP_PAIRS}
SELECT os, nu, row_number() OVER (PARTITION BY os, nu ORDER BY id) AS count FROM pairs"""

COUNT_HASH_CONTENT = f"""WITH {STARTUP_PAIRS}
SELECT 'os:un:cunt' AS hash, coalesce(os, 'null') || CAST(nu AS VARCHAR) AS field, CAST(count(*) AS VARCHAR) AS value
FROM pairs GROUP BY os, nu"""

FIRST_FIFTY_EVENTS = "SELECT id, os, event, uid FROM app_events ORDER BY id LIMIT 50"

EVENT_COUNT_COLUMNS = "SELECT id, os, nu, 1 AS one FROM app_events"

EVENTS_WITH_NESTED_PRODUCT = """
SELECT e.id, e.os, e.event, e.uid, coalesce(e.nu, 0) AS nu, coalesce(e."time", 0) AS "time",
       struct_pack(category := p.category, name := p.name) AS product
FROM app_events e JOIN products p ON e.id = p.access_id"""

STARTUP_EVENTS = "SELECT id, os, nu, event FROM app_events WHERE event = 'startup'"

EVENT_PRODUCT_PAIRS = """
SELECT e.id, e.event, e.os, e.nu, p.category, p.name
FROM app_events e JOIN products p ON e.id = p.access_id"""

EVENTS_WITHOUT_PRODUCT = """
SELECT id, event, os FROM app_events e
WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.access_id = e.id)"""

DISTINCT_STARTUP_USERS = """
SELECT os, coalesce(nu, 0) AS nu, count(DISTINCT uid) AS users
FROM app_events e
WHERE event = 'startup' AND EXISTS (SELECT 1 FROM products p WHERE p.access_id = e.id)
GROUP BY os, coalesce(nu, 0)"""

EVENTS_WITH_ZERO_DEFAULTS = """
SELECT id, device, deviceType, os, event, net, channel, uid, coalesce(nu, 0) AS nu, ip,
       coalesce("time", 0) AS "time", version
FROM app_events"""

STUDENT_ROWS = "SELECT id, name, age FROM students"

NORMALISED_STARTUPS_PER_OS = r"""
SELECT regexp_replace(lower(os), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS os, coalesce(nu, 0) AS nu,
       count(*) AS events, count(DISTINCT uid) AS users
FROM app_events
WHERE regexp_replace(lower(event), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = 'startup'
GROUP BY 1, 2"""

SESSIONS_PER_USER = """
WITH used AS (SELECT uid, time FROM app_events WHERE uid IS NOT NULL AND time BETWEEN 1 AND 253402300799999),
marked AS (SELECT *, CASE WHEN time - lag(time) OVER w <= 1800000 THEN 0 ELSE 1 END AS starts FROM used WINDOW w AS (PARTITION BY uid ORDER BY time)),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY uid ORDER BY time ROWS UNBOUNDED PRECEDING) AS session FROM marked)
SELECT uid, make_timestamp(min(time) * 1000) AS session_start, make_timestamp(max(time) * 1000) AS session_end, count(*) AS events
FROM numbered GROUP BY uid, session
"""

USERS_RETURNING_PER_DAY = """
WITH active AS (SELECT DISTINCT uid, time // 86400000 AS day FROM app_events
                WHERE event = 'startup' AND uid IS NOT NULL AND time BETWEEN 1 AND 253402300799999),
first AS (SELECT uid, min(day) AS cohort FROM active GROUP BY uid),
size AS (SELECT cohort, count(*) AS n FROM first GROUP BY cohort)
SELECT DATE '1970-01-01' + cohort::int AS cohort_day, (day - cohort)::int AS day_no, count(*) AS users, count(*) / any_value(n)::double AS share
FROM active JOIN first USING (uid) JOIN size USING (cohort) GROUP BY cohort, day
"""

USERS_PER_FUNNEL_STEP = """
WITH used AS (SELECT * FROM app_events WHERE uid IS NOT NULL AND time >= 1),
s1 AS (SELECT uid, min(time) AS t FROM used WHERE event = 'startup' GROUP BY uid),
s2 AS (SELECT uid, min(time) AS t FROM used JOIN s1 USING (uid) WHERE event = 'browse' AND time > s1.t GROUP BY uid),
s3 AS (SELECT uid, min(time) AS t FROM used JOIN s2 USING (uid) WHERE event = 'click' AND time > s2.t GROUP BY uid),
s4 AS (SELECT uid, min(time) AS t FROM used JOIN s3 USING (uid) WHERE event = 'pay' AND time > s3.t GROUP BY uid),
homes AS (SELECT uid, arg_min(channel, {'time': time, 'id': id}) AS channel FROM used WHERE event = 'startup' AND channel IS NOT NULL GROUP BY uid),
reached AS (SELECT uid, 1 AS step FROM s1 UNION ALL SELECT uid, 2 FROM s2 UNION ALL SELECT uid, 3 FROM s3 UNION ALL SELECT uid, 4 FROM s4),
placed AS (SELECT step, channel FROM reached LEFT JOIN homes USING (uid)),
steps AS (SELECT * FROM (VALUES (1, 'startup'), (2, 'browse'), (3, 'click'), (4, 'pay')) AS v(step, event)),
channels AS (SELECT DISTINCT channel FROM placed)
SELECT c.channel, s.step, s.event, count(p.step) AS users
FROM channels c CROSS JOIN steps s LEFT JOIN placed p ON p.step = s.step AND p.channel IS NOT DISTINCT FROM c.channel
GROUP BY c.channel, s.step, s.event
"""

ACTIVE_USERS_PER_DAY = """
WITH active AS (SELECT DISTINCT uid, (time // 86400000)::int AS d FROM app_events
                WHERE uid IS NOT NULL AND time BETWEEN 1 AND 253402300799999),
days AS (SELECT DISTINCT d FROM active)
SELECT DATE '1970-01-01' + days.d AS day, count(DISTINCT uid) FILTER (active.d = days.d) AS daily,
       count(DISTINCT uid) FILTER (active.d > days.d - 7) AS weekly, count(DISTINCT uid) AS monthly
FROM days JOIN active ON active.d BETWEEN days.d - 29 AND days.d GROUP BY days.d
"""

EVENTS_STORED_ONCE = """
SELECT * FROM app_events e
QUALIFY coalesce(time, 0) < 1 OR row_number() OVER (
  PARTITION BY device, "deviceType", os, event, net, channel, uid, nu, ip, time, version ORDER BY id) = 1
"""

PAYMENTS_WITH_LAST_PUSH = """
WITH used AS (SELECT * FROM app_events WHERE uid IS NOT NULL AND time >= 1)
SELECT p.id, arg_max(o.id, {'time': o.time, 'first': -o.id}) AS push_id, p.time - max(o.time) AS delay_ms
FROM used p LEFT JOIN used o ON o.event = 'push_open' AND o.uid = p.uid AND o.time < p.time
WHERE p.event = 'pay' GROUP BY p.id, p.time
"""

TOP_CLICKED_PRODUCTS_PER_HOUR = """
WITH clicks AS (SELECT DISTINCT id, time // 300000 AS step, name FROM app_events JOIN products ON id = access_id
                WHERE event = 'click' AND time BETWEEN 1 AND 253402300799999 AND name IS NOT NULL),
counts AS (SELECT step - back AS start, name, count(*) AS clicks FROM clicks, range(12) AS r(back) GROUP BY ALL)
SELECT make_timestamp(start * 300000000) AS window_start, row_number() OVER w AS rank, name, clicks
FROM counts WINDOW w AS (PARTITION BY start ORDER BY clicks DESC, name) QUALIFY rank <= 3
"""

PRODUCTS_WITH_COMMON_BUYERS = """
WITH bought AS (SELECT DISTINCT uid, name FROM app_events JOIN products ON id = access_id
                WHERE event = 'pay' AND uid IS NOT NULL AND name IS NOT NULL),
pairs AS (SELECT a.name, b.name AS other, count(*) AS users FROM bought a JOIN bought b ON a.uid = b.uid AND a.name <> b.name GROUP BY ALL)
SELECT name, row_number() OVER w AS rank, other, users FROM pairs
WINDOW w AS (PARTITION BY name ORDER BY users DESC, other) QUALIFY rank <= 5
"""
