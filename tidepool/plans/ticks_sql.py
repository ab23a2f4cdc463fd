"""Reference SQL (DuckDB dialect) for the event-time jobs over ``word_ticks``."""

# Valid timed words: at least three pieces, ts_ms a 64-bit and n a 32-bit plain integer.
VALID_TICKS = r"""
tick_pieces AS (
  SELECT seq, line,
         CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS p
  FROM word_ticks
), tick_parsed AS (
  SELECT seq, p,
         CASE WHEN regexp_full_match(p[1], '[+-]?[0-9]+') THEN TRY_CAST(p[1] AS BIGINT) END AS ts_ms,
         p[2] AS word,
         CASE WHEN regexp_full_match(p[3], '[+-]?[0-9]+') THEN TRY_CAST(p[3] AS INTEGER) END AS n
  FROM tick_pieces
), ticks AS (
  SELECT seq, ts_ms, word, n FROM tick_parsed WHERE len(p) >= 3 AND ts_ms IS NOT NULL AND n IS NOT NULL
)"""

# Watermark = largest earlier ts_ms (delay 0); late when the 5 s window had closed.
TAGGED_TICKS = VALID_TICKS + r""", marked AS (
  SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark FROM ticks
), tagged AS (
  SELECT *, ts_ms - ((ts_ms % 5000) + 5000) % 5000 AS ws,
         coalesce(ts_ms - ((ts_ms % 5000) + 5000) % 5000 + 5000 - 1 <= watermark, false) AS is_late
  FROM marked
)"""

PARSED_TICKS = f"WITH {VALID_TICKS} SELECT seq, ts_ms, word, n FROM ticks"

TICKS_ABOVE_FIVE = f"WITH {VALID_TICKS} SELECT seq, ts_ms, word, n FROM ticks WHERE n > 5"

RUNNING_READING_SUM = f"""WITH {VALID_TICKS}
SELECT seq, word, CAST(sum(n) OVER (PARTITION BY word ORDER BY seq ROWS UNBOUNDED PRECEDING) AS BIGINT) AS total
FROM ticks"""

WATERMARKED_TICKS = f"WITH {TAGGED_TICKS} SELECT seq, ts_ms, word, n, watermark FROM marked"

ON_TIME_WINDOW_SUMS = f"""WITH {TAGGED_TICKS}
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end, word,
       CAST(sum(n) AS BIGINT) AS total
FROM tagged WHERE NOT is_late GROUP BY ws, word"""

LATE_READINGS = f"WITH {TAGGED_TICKS} SELECT seq, word, n FROM tagged WHERE is_late"

LABELLED_WINDOW_SUMS = f"""WITH {TAGGED_TICKS}, sums AS (
  SELECT ws, word, CAST(sum(n) AS BIGINT) AS total FROM tagged WHERE NOT is_late GROUP BY ws, word
)
SELECT make_timestamp(ws * 1000) AS window_start, word, total,
       '[' || strftime(make_timestamp(ws * 1000), '%Y-%m-%d %H:%M:%S') || '==>' || CAST(ws + 5000 AS VARCHAR)
       || '],' || word || '--->' || CAST(total AS VARCHAR) AS label
FROM sums"""

ON_TIME_WINDOW_CONTENTS = f"""WITH {TAGGED_TICKS}
SELECT make_timestamp(ws * 1000) AS window_start, word, count(*) AS rows, max(n) AS max_n,
       list(n ORDER BY seq) AS ns
FROM tagged WHERE NOT is_late GROUP BY ws, word"""

LATE_SHARE_PER_WORD = f"""WITH {TAGGED_TICKS}
SELECT word, count(*) AS readings, count(*) FILTER (WHERE is_late) AS late,
       CAST(count(*) FILTER (WHERE is_late) AS DOUBLE) / count(*) AS late_share
FROM tagged GROUP BY word"""

WINDOWS_WITH_CLOSING_READING = f"""WITH {TAGGED_TICKS}, sums AS (
  SELECT ws, word, CAST(sum(n) AS BIGINT) AS total FROM tagged WHERE NOT is_late GROUP BY ws, word
), closed AS (
  SELECT w.ws, min(t.seq) AS closed_by FROM (SELECT DISTINCT ws FROM sums) w JOIN ticks t ON t.ts_ms >= w.ws + 4999 GROUP BY w.ws
)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end, word, total, closed_by
FROM sums LEFT JOIN closed USING (ws)"""

READINGS_FAR_FROM_MEDIAN = f"""WITH {VALID_TICKS}, daily AS (
  SELECT *, floor(ts_ms::decimal(38, 0) / 86400000) AS d FROM ticks
), centred AS (SELECT *, median(n) OVER (PARTITION BY word, d) AS median FROM daily),
spreads AS (SELECT *, median(abs(n - median)) OVER (PARTITION BY word, d) AS spread FROM centred)
SELECT seq, word, n, median, spread FROM spreads WHERE abs(n - median) > 5 * spread"""
