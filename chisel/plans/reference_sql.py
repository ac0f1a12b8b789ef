"""Plain-SQL statements of what some queries return, for checking them with DuckDB.

Each constant is one query over tables registered under their own names
(``stopword_lines``, ``count_lines``). They state the same semantics as the
DataFrame code in :mod:`chisel.plans.queries` in a second, independent way:
string functions, JSON functions and window ranking of a different engine.
The score is computed with the same exact integer products converted to double
in the same order, so both engines give bit-identical scores.
"""

# Leading or trailing white space: Unicode separators, ASCII controls 9-13,
# information separators 28-31 and NEXT LINE (the same set the tokenizer uses).
_EDGE_SPACE = r"'^[\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}]+|[\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}]+$'"

STOPWORD_SET = f"""
SELECT DISTINCT word
FROM (SELECT lower(regexp_replace(value, {_EDGE_SPACE}, '', 'g')) AS word FROM stopword_lines)
WHERE word <> ''
"""

# Count record lines split at the first tab into a JSON key and a JSON integer count.
_COUNT_RECORDS_CTE = r"""
split AS (
    SELECT line_id,
           CASE WHEN instr(value, chr(9)) > 0 THEN substr(value, 1, instr(value, chr(9)) - 1) END AS key,
           CASE WHEN instr(value, chr(9)) > 0 THEN substr(value, instr(value, chr(9)) + 1) END AS count_text
    FROM count_lines
),
keyed AS (
    SELECT line_id, key, count_text,
           CASE WHEN json_valid(key) AND json_type(key) = 'ARRAY' THEN json_array_length(key) END AS size
    FROM split
),
records AS (
    SELECT line_id,
           json_extract_string(key, '$[0]') AS kind,
           CASE WHEN json_extract_string(key, '$[0]') = 't' THEN json_extract_string(key, '$[1]') END AS term,
           CASE WHEN json_extract_string(key, '$[0]') = 't' THEN json_extract_string(key, '$[2]')
                WHEN json_extract_string(key, '$[0]') = 'c' THEN json_extract_string(key, '$[1]') END AS category,
           TRY_CAST(regexp_extract(count_text, '^[ \t\r\n]*(-?(?:0|[1-9][0-9]*))[ \t\r\n]*$', 1) AS BIGINT) AS docs
    FROM keyed
    WHERE size IS NOT NULL
      AND (   (size = 3 AND json_type(key, '$[0]') = 'VARCHAR' AND json_type(key, '$[1]') = 'VARCHAR'
               AND json_type(key, '$[2]') = 'VARCHAR' AND json_extract_string(key, '$[0]') = 't')
           OR (size = 2 AND json_type(key, '$[0]') = 'VARCHAR' AND json_type(key, '$[1]') = 'VARCHAR'
               AND json_extract_string(key, '$[0]') = 'c')
           OR (size = 1 AND json_type(key, '$[0]') = 'VARCHAR' AND json_extract_string(key, '$[0]') = 'n'))
      AND regexp_extract(count_text, '^[ \t\r\n]*(-?(?:0|[1-9][0-9]*))[ \t\r\n]*$', 1) <> ''
),
good AS (SELECT * FROM records WHERE docs IS NOT NULL)
"""

COUNT_RECORDS = f"""
WITH {_COUNT_RECORDS_CTE}
SELECT line_id, kind, term, category, docs FROM good
"""

TERM_COUNT_RECORDS = f"""
WITH {_COUNT_RECORDS_CTE}
SELECT line_id, term, category, docs AS a FROM good WHERE kind = 't'
"""

_MERGED_CTE = f"""
{_COUNT_RECORDS_CTE},
merged AS (
    SELECT kind, term, category, CAST(sum(docs) AS BIGINT) AS docs
    FROM good GROUP BY kind, term, category
)
"""

MERGED_COUNT_RUNS = f"""
WITH {_MERGED_CTE}
SELECT kind, term, category, docs FROM merged
"""

_STATS_CTE = f"""
{_MERGED_CTE},
corpus AS (SELECT CAST(coalesce(sum(docs), 0) AS BIGINT) AS n FROM merged WHERE kind = 'n'),
stats AS (
    SELECT category, CAST(sum(docs) AS BIGINT) AS n_c, (SELECT n FROM corpus) AS n
    FROM merged WHERE kind = 'c' GROUP BY category
)
"""

COUNT_RUN_STATS = f"""
WITH {_STATS_CTE}
SELECT category, n_c, n FROM stats
"""

COUNT_RUN_REPORT = f"""
WITH {_STATS_CTE},
terms AS (
    SELECT term, category, docs AS a, sum(docs) OVER (PARTITION BY term) AS df
    FROM merged WHERE kind = 't'
),
scored AS (
    SELECT t.category, t.term,
           CAST(s.n AS DOUBLE)
             * (CAST(CAST(t.a AS HUGEINT) * s.n - CAST(t.df AS HUGEINT) * s.n_c AS DOUBLE)
                * CAST(CAST(t.a AS HUGEINT) * s.n - CAST(t.df AS HUGEINT) * s.n_c AS DOUBLE))
             / (CAST(CAST(t.df AS HUGEINT) * (s.n - t.df) AS DOUBLE)
                * CAST(CAST(s.n_c AS HUGEINT) * (s.n - s.n_c) AS DOUBLE)) AS chi2
    FROM terms t JOIN stats s ON t.category = s.category
    WHERE t.df < s.n AND s.n_c < s.n AND t.a >= 1
),
ranked AS (
    SELECT category, term, chi2,
           row_number() OVER (PARTITION BY category ORDER BY chi2 DESC, term ASC) AS rank
    FROM scored
),
top AS (SELECT * FROM ranked WHERE rank <= 75),
category_lines AS (
    SELECT 0 AS section, category,
           category || ' ' || string_agg(term || ':' || printf('%.4f', chi2), ' ' ORDER BY rank) AS line
    FROM top GROUP BY category
),
dictionary_line AS (
    SELECT 1 AS section, CAST(NULL AS VARCHAR) AS category,
           coalesce((SELECT string_agg(term, ' ' ORDER BY term) FROM (SELECT DISTINCT term FROM top)), '') AS line
),
lines AS (SELECT * FROM category_lines UNION ALL SELECT * FROM dictionary_line)
SELECT CAST(row_number() OVER (ORDER BY section, category) AS BIGINT) AS line_no, line FROM lines
"""
