"""Reference DuckDB queries for some of the corpus jobs, run against views of the input tables."""

from reelkin.llm.quality import STOP_WORDS

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_STOP_WORDS_SQL = ", ".join(f"'{word}', '{word.capitalize()}'" for word in STOP_WORDS)

DOCUMENT_QUALITY_SQL = rf"""
WITH split AS MATERIALIZED (
  SELECT row_number() OVER () AS row_no, doc_id, text, regexp_extract_all(text, '{_WORD_PATTERN}') AS words,
         [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '{_WORD_PATTERN}')] AS lines
  FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
),
triples AS (
  SELECT row_no, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS wording
  FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
  WINDOW w AS (PARTITION BY row_no ORDER BY place)
),
repeated AS (
  SELECT * FROM triples WHERE wording IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY row_no, wording) > 1
),
covered AS (
  SELECT row_no, count(DISTINCT place) AS n
  FROM (SELECT row_no, unnest([place, place + 1, place + 2]) AS place FROM repeated) GROUP BY row_no
),
counts AS (
  SELECT doc_id, len(words) AS n_words,
         coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
         len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
         len(lines) - len(list_distinct(lines)) AS n_dup_lines,
         coalesce(covered.n, 0) AS n_repeat_words,
         len([1 FOR word IN words IF word IN ({_STOP_WORDS_SQL})]) AS n_stop_words,
         len([1 FOR line IN lines IF regexp_matches(line, '^[\s\v]*[-*•]')]) AS n_bullets,
         len([1 FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[ \t\r]*$')]) AS n_ellipses,
         greatest(len(words), 1) AS per_word, greatest(len(lines), 1) AS per_line
  FROM split LEFT JOIN covered USING (row_no)
),
judged AS (
  SELECT *, concat_ws(' ',
    if(n_words < 50, 'n_words', NULL),
    if(n_repeat_words / per_word > 0.5, 'repeat_word_ratio', NULL),
    if(word_chars / per_word NOT BETWEEN 2.5 AND 12, 'mean_word_length', NULL),
    if(n_symbols / per_word > 0.25, 'symbol_ratio', NULL),
    if(n_stop_words / per_word < 0.03, 'stop_word_ratio', NULL),
    if(n_dup_lines / per_line > 0.5, 'dup_line_ratio', NULL),
    if(n_bullets / per_line > 0.9, 'bullet_line_ratio', NULL),
    if(n_ellipses / per_line > 0.5, 'ellipsis_line_ratio', NULL)) AS failed_rules
  FROM counts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
       failed_rules = '' AS kept, failed_rules
FROM judged
"""

# Every five hex digits (20 bits) convert to four Base32 digits.
ARCHIVED_PAGES_SQL = """
WITH hashed AS (
  SELECT page_id, strlen(html) AS payload_bytes, sha1(html) AS digits,
         row_number() OVER w = 1 AS is_first, first_value(page_id) OVER w AS first_id
  FROM (SELECT page_id, coalesce(html, '') AS html FROM pages)
  WINDOW w AS (PARTITION BY html ORDER BY page_id NULLS LAST)
)
SELECT page_id, payload_bytes,
       array_to_string([
         substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
                1 + (('0x' || substr(digits, 1 + i // 4 * 5, 5))::INT >> (15 - i % 4 * 5)) % 32, 1)
         FOR i IN range(32)], '') AS payload_digest,
       if(is_first, 'response', 'revisit') AS record_type,
       if(is_first, NULL, first_id) AS refers_to
FROM hashed
"""
