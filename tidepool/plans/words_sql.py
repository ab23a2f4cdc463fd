"""Reference SQL (DuckDB dialect) for the word-stream jobs, over ``word_lines`` (and ``word_ticks``,
``access_log`` for the two-input jobs)."""

from tidepool.plans.ticks_sql import VALID_TICKS

# Comma tokens as String.split returns them, with their 0-based position.
LINE_TOKENS = r"""
split_lines AS (
  SELECT seq, line,
         CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS p
  FROM word_lines
), tokens AS (
  SELECT seq, CAST(generate_subscripts(p, 1) - 1 AS INTEGER) AS pos, unnest(p) AS token FROM split_lines
)"""

# Lower-cased, then stripped of every character up to U+0020 at both ends.
NORMALISED = LINE_TOKENS + r""", normalised AS (
  SELECT seq, pos, regexp_replace(lower(token), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS word FROM tokens
), kept AS (SELECT * FROM normalised WHERE length(word) > 0)"""

# Full upper-case mapping: DuckDB keeps ß and the Latin ligatures, which map to several letters.
FULL_UPPER = ("upper(replace(replace(replace(replace(replace(replace(replace(replace({c}, 'ß', 'SS'), 'ﬀ', 'FF'), "
              "'ﬁ', 'FI'), 'ﬂ', 'FL'), 'ﬃ', 'FFI'), 'ﬄ', 'FFL'), 'ﬅ', 'ST'), 'ﬆ', 'ST'))")

TOKENS_WITH_POSITION = f"WITH {LINE_TOKENS} SELECT seq, pos, token FROM tokens"

NON_EMPTY_TOKENS = f"WITH {LINE_TOKENS} SELECT seq, pos, token FROM tokens WHERE length(token) > 0"

LINES_NOT_NO = "SELECT seq, line FROM word_lines WHERE line IS DISTINCT FROM 'no'"

WORD_COUNTS_AS_WRITTEN = f"WITH {LINE_TOKENS} SELECT token AS word, count(*) AS count FROM tokens WHERE length(token) > 0 GROUP BY token"

RUNNING_NORMALISED_WORD_COUNTS = f"""WITH {NORMALISED}
SELECT seq, pos, word, row_number() OVER (PARTITION BY word ORDER BY seq, pos) AS count FROM kept"""

NORMALISED_WORD_TOTALS = f"WITH {NORMALISED} SELECT word, count(*) AS count FROM kept GROUP BY word"

RUNNING_TOKEN_COUNTS = f"""WITH {LINE_TOKENS}
SELECT seq, pos, token AS word, row_number() OVER (PARTITION BY token ORDER BY seq, pos) AS count FROM tokens"""

UPPER_LINE_COUNTS = ("SELECT " + FULL_UPPER.format(c="line") + " AS line, count(*) AS count FROM word_lines "
                     "WHERE line IS DISTINCT FROM 'no' GROUP BY 1")

UPPER_LINES_AND_TENFOLD_COUNTS = (f"WITH {VALID_TICKS} SELECT " + FULL_UPPER.format(c="line") + " AS value FROM word_lines "
                                  "UNION ALL SELECT CAST(CAST(n AS BIGINT) * 10 AS VARCHAR) FROM ticks")

SPACE_AND_COMMA_TOKENS = r"""
SELECT unnest(CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
                   ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END) AS token FROM word_lines
UNION ALL
SELECT unnest(CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
                   ELSE string_split(regexp_replace(line, ',+$', ''), ',') END) FROM access_log"""

WORD_LINES = "SELECT line FROM word_lines"
