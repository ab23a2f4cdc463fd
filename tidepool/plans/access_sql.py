"""Reference SQL (DuckDB dialect) for the access-log jobs, over the ``access_log`` table.

Each constant states in SQL what one job returns; the tests compare the job with it.
"""

# Valid access lines: split on commas after dropping the trailing run of commas; at least three
# pieces; time and traffic plain base-10 integers within 64 bits.
VALID_ACCESS = r"""
pieces AS (
  SELECT seq, arrived_at, line,
         CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS p
  FROM access_log
), parsed AS (
  SELECT seq, arrived_at, line, p,
         CASE WHEN regexp_full_match(p[1], '[+-]?[0-9]+') THEN TRY_CAST(p[1] AS BIGINT) END AS "time",
         p[2] AS domain,
         CASE WHEN regexp_full_match(p[3], '[+-]?[0-9]+') THEN TRY_CAST(p[3] AS BIGINT) END AS traffic
  FROM pieces
), access AS (
  SELECT seq, arrived_at, "time", domain, traffic FROM parsed
  WHERE len(p) >= 3 AND "time" IS NOT NULL AND traffic IS NOT NULL
)"""

# Lines read as CSV rows (timestamp, domain, traffic): exactly three fields, integer first field,
# plain decimal third field; empty domain is NULL; empty lines skipped.
CSV_ACCESS = r"""
fields AS (
  SELECT seq, line, string_split(line, ',') AS f FROM access_log WHERE line <> ''
), csv AS (
  SELECT seq, TRY_CAST(f[1] AS BIGINT) AS "timestamp", NULLIF(f[2], '') AS domain,
         TRY_CAST(f[3] AS DOUBLE) AS traffic, TRY_CAST(f[3] AS DECIMAL(38, 10)) AS traffic_exact
  FROM fields
  WHERE len(f) = 3 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[3], '[+-]?[0-9]+(\.[0-9]+)?')
)"""

PARSED_ACCESS_RECORDS = f"WITH {VALID_ACCESS} SELECT seq, \"time\", domain, traffic FROM access"

TRAFFIC_PER_DOMAIN = f"WITH {VALID_ACCESS} SELECT domain, CAST(sum(traffic) AS BIGINT) AS total FROM access GROUP BY domain"

TRAFFIC_PER_DOMAIN_DOUBLE = (f"WITH {VALID_ACCESS} SELECT domain, CAST(sum(traffic) AS DOUBLE) AS traffics "
                             "FROM access GROUP BY domain")

TRAFFIC_PER_DAY_AND_DOMAIN = f"""WITH {VALID_ACCESS}
SELECT "time", domain, count(*) AS lines, CAST(sum(traffic) AS BIGINT) AS traffic FROM access GROUP BY "time", domain"""

RUNNING_TRAFFIC_IN_RECORD = f"""WITH {VALID_ACCESS}
SELECT seq, first_value("time") OVER (PARTITION BY domain ORDER BY seq) AS "time", domain,
       CAST(sum(traffic) OVER (PARTITION BY domain ORDER BY seq ROWS UNBOUNDED PRECEDING) AS BIGINT) AS traffic
FROM access"""

RUNNING_TRAFFIC_FOLD = f"""WITH {VALID_ACCESS}
SELECT seq, domain,
       CAST(sum(traffic) OVER (PARTITION BY domain ORDER BY seq ROWS UNBOUNDED PRECEDING) AS BIGINT) AS traffic
FROM access"""

TRAFFIC_HISTORY_ROWS = f"""WITH {VALID_ACCESS}
SELECT seq, domain AS name,
       CAST(sum(traffic) OVER (PARTITION BY domain ORDER BY seq ROWS UNBOUNDED PRECEDING) AS BIGINT) AS age
FROM access"""

APPEND_ROWS = f"WITH {VALID_ACCESS} SELECT seq, domain AS name, traffic AS age FROM access"

TRAFFIC_CHANGELOG_CTE = f"""{VALID_ACCESS}, run AS (
  SELECT seq, domain, traffic,
         sum(traffic) OVER (PARTITION BY domain ORDER BY seq ROWS UNBOUNDED PRECEDING) AS total,
         row_number() OVER (PARTITION BY domain ORDER BY seq) AS rn
  FROM access
), changes AS (
  SELECT seq, 0 AS pos, true AS is_add, domain, CAST(total AS DOUBLE) AS traffics FROM run WHERE rn = 1
  UNION ALL
  SELECT seq, 0, false, domain, CAST(total - traffic AS DOUBLE) FROM run WHERE rn > 1 AND traffic <> 0
  UNION ALL
  SELECT seq, 1, true, domain, CAST(total AS DOUBLE) FROM run WHERE rn > 1 AND traffic <> 0
)"""

TRAFFIC_CHANGELOG = f"WITH {TRAFFIC_CHANGELOG_CTE} SELECT seq, CAST(pos AS INTEGER) AS pos, is_add, domain, traffics FROM changes"

FOLDED_CHANGELOG = f"""WITH {TRAFFIC_CHANGELOG_CTE}, last AS (
  SELECT domain, arg_max(struct_pack(is_add := is_add, traffics := traffics), seq * 2 + pos) AS e
  FROM changes GROUP BY domain
)
SELECT domain, e.traffics AS traffics FROM last WHERE e.is_add"""

COUNT_WINDOW_GROUPS_CTE = f"""{VALID_ACCESS}, numbered AS (
  SELECT seq, domain, traffic, row_number() OVER (PARTITION BY domain ORDER BY seq) AS rn FROM access
), grouped AS (
  SELECT domain, CAST((rn - 1) // 3 AS BIGINT) AS group_no, count(*) AS n, sum(traffic) AS s,
         list(traffic ORDER BY seq) AS vals
  FROM numbered GROUP BY domain, (rn - 1) // 3
)"""

AVERAGE_OF_EVERY_THIRD = (f"WITH {COUNT_WINDOW_GROUPS_CTE} SELECT domain, group_no, CAST(s AS DOUBLE) / 3 AS avg "
                          "FROM grouped WHERE n = 3")

BUFFERED_EVERY_THIRD = (f"WITH {COUNT_WINDOW_GROUPS_CTE} SELECT domain, group_no, vals AS traffic_values, "
                        "CAST(s AS DOUBLE) / 3 AS avg FROM grouped WHERE n = 3")

# Window start in microseconds (floored; epoch_ms would round).
_WINDOW_OF_ARRIVAL = "(epoch_us(arrived_at) - ((epoch_us(arrived_at) % 5000000) + 5000000) % 5000000)"

TRAFFIC_PER_ARRIVAL_WINDOW = f"""WITH {VALID_ACCESS}
SELECT make_timestamp(w) AS window_start, make_timestamp(w + 5000000) AS window_end,
       CAST(sum(traffic) AS BIGINT) AS total
FROM (SELECT *, {_WINDOW_OF_ARRIVAL} AS w FROM access) GROUP BY w"""

TRAFFIC_PER_ARRIVAL_WINDOW_AND_DOMAIN = f"""WITH {VALID_ACCESS}
SELECT make_timestamp(w) AS window_start, make_timestamp(w + 5000000) AS window_end, domain,
       CAST(sum(traffic) AS BIGINT) AS total
FROM (SELECT *, {_WINDOW_OF_ARRIVAL} AS w FROM access) GROUP BY w, domain"""

LARGEST_TRAFFIC_PER_ARRIVAL_WINDOW = f"""WITH {VALID_ACCESS}
SELECT make_timestamp(w) AS window_start, make_timestamp(w + 5000000) AS window_end,
       max(traffic) AS max_traffic
FROM (SELECT *, {_WINDOW_OF_ARRIVAL} AS w FROM access) GROUP BY w"""

ROUTED_ACCESS_ROWS = f"""WITH {VALID_ACCESS}, second AS (
  SELECT arg_min(domain, seq) AS d FROM access WHERE domain <> 'portal.example'
)
SELECT seq, domain,
       CAST(CASE WHEN domain = 'portal.example' THEN 0 WHEN domain = (SELECT d FROM second) THEN 1 ELSE 2 END
            AS INTEGER) AS "partition"
FROM access"""

LOG_TWICE = "SELECT seq, line FROM access_log UNION ALL SELECT seq, line FROM access_log"

ACCEPTED_CSV_ROWS = f"WITH {CSV_ACCESS} SELECT seq, \"timestamp\", domain, traffic FROM csv"

CSV_TRAFFIC_PER_DOMAIN = (f"WITH {CSV_ACCESS} SELECT domain, CAST(sum(traffic_exact) AS DOUBLE) AS traffics "
                          "FROM csv GROUP BY domain")

HOT_DOMAIN_ROWS = f"WITH {VALID_ACCESS} SELECT seq, \"time\", domain, traffic FROM access WHERE domain = 'portal.example'"

LARGE_TRANSFER_ROWS = f"WITH {VALID_ACCESS} SELECT seq, \"time\", domain, traffic FROM access WHERE traffic > 1000"

ACCESS_LINES = "SELECT line FROM access_log"

TOP_TEN_DOMAINS_PER_DAY = f"""WITH {VALID_ACCESS}, per_day AS (
  SELECT "time", domain, CAST(sum(traffic) AS BIGINT) AS traffic FROM access GROUP BY "time", domain
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY "time" ORDER BY traffic DESC, domain ASC) AS rank FROM per_day
)
SELECT "time", CAST(rank AS INTEGER) AS rank, domain, traffic FROM ranked WHERE rank <= 10"""

REJECTED_LINES_BY_REASON = f"""WITH {VALID_ACCESS}, reasons AS (
  SELECT CASE WHEN len(p) < 3 THEN 'too_few_fields'
              WHEN "time" IS NULL THEN 'bad_time'
              WHEN traffic IS NULL THEN 'bad_traffic' END AS reason
  FROM parsed
)
SELECT reason, count(*) AS lines FROM reasons WHERE reason IS NOT NULL GROUP BY reason"""

CSV_TRAFFIC_CHANGELOG = f"""WITH {CSV_ACCESS}, run AS (
  SELECT seq, domain, traffic_exact AS traffic,
         sum(traffic_exact) OVER (PARTITION BY domain ORDER BY seq ROWS UNBOUNDED PRECEDING) AS total,
         row_number() OVER (PARTITION BY domain ORDER BY seq) AS rn
  FROM csv
)
SELECT seq, 0 AS pos, true AS is_add, domain, CAST(total AS DOUBLE) AS traffics FROM run WHERE rn = 1
UNION ALL
SELECT seq, 0, false, domain, CAST(total - traffic AS DOUBLE) FROM run WHERE rn > 1 AND traffic <> 0
UNION ALL
SELECT seq, 1, true, domain, CAST(total AS DOUBLE) FROM run WHERE rn > 1 AND traffic <> 0"""

# Makes a row for every 5-minute interval of a month, also where a domain has no line.
TRAFFIC_BILLED_PER_MONTH = f"""WITH {VALID_ACCESS}, found AS (
  SELECT date_trunc('month', arrived_at)::DATE AS month, domain, epoch_us(arrived_at) // 300000000 AS slot, sum(traffic) AS value
  FROM access GROUP BY ALL
), months AS (
  SELECT month, domain, sum(value) AS total, epoch_us(month::TIMESTAMP) // 300000000 AS first,
         288 * day(last_day(month)) AS slots FROM found GROUP BY month, domain
), filled AS (
  SELECT m.*, coalesce(f.value, 0) AS value,
         row_number() OVER (PARTITION BY m.month, m.domain ORDER BY coalesce(f.value, 0) DESC) AS rank
  FROM (SELECT *, unnest(range(first, first + slots)) AS slot FROM months) m LEFT JOIN found f USING (month, domain, slot)
)
SELECT month, domain, any_value(total)::BIGINT AS total, max(value)::BIGINT AS peak,
       max(value) FILTER (rank > slots * 5 // 100)::BIGINT AS billed
FROM filled GROUP BY month, domain"""

LINES_FAR_ABOVE_USUAL = f"""WITH RECURSIVE {VALID_ACCESS}, numbered AS MATERIALIZED (
  SELECT *, row_number() OVER (PARTITION BY domain ORDER BY seq) AS rn FROM access
), moved AS (
  SELECT seq, domain, traffic, rn, NULL::DOUBLE AS usual, traffic::DOUBLE AS after FROM numbered WHERE rn = 1
  UNION ALL
  SELECT n.seq, n.domain, n.traffic, n.rn, m.after, m.after + (n.traffic - m.after) / 8
  FROM moved m JOIN numbered n ON n.domain = m.domain AND n.rn = m.rn + 1
)
SELECT seq, domain, traffic, usual FROM moved WHERE usual > 0 AND traffic > 10 * usual"""
