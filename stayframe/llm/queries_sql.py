"""DuckDB statements of what the text queries return, where SQL can say it; the tests compare both."""

LINES_WITHOUT_REPEATS = r"""
WITH lines AS (
  SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
         generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS position
  FROM documents
), keyed AS (
  SELECT *, translate(trim(line, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM lines
), repeated AS (
  SELECT key, min(doc_id) AS keeper FROM keyed WHERE length(key) >= 10
  GROUP BY key HAVING count(DISTINCT doc_id) >= 2
)
SELECT k.doc_id, count(*) AS n_lines, count(*) FILTER (r.keeper <> k.doc_id) AS n_dropped,
       sha256(coalesce(string_agg(k.line, chr(10) ORDER BY k.position) FILTER (r.keeper IS NULL OR r.keeper = k.doc_id), '')) AS kept_sha256
FROM keyed k LEFT JOIN repeated r USING (key)
GROUP BY k.doc_id
"""

FIXED_PHRASES = r"""
WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang,
         unnest(string_split_regex(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
  FROM documents
), words AS (
  SELECT lang, list_filter(string_split_regex(piece, '[\x20\x09]+'), lambda w: w <> '') AS words FROM pieces
), counted AS (
  SELECT lang, words[i : i + size - 1] AS words, count(*) AS f
  FROM (SELECT lang, words, size, unnest(range(1, len(words) - size + 2)) AS i FROM words, range(1, 6) sizes(size))
  GROUP BY ALL
), totals AS (
  SELECT lang, sum(f) AS n FROM counted WHERE len(words) = 1 GROUP BY lang
), candidates AS (
  SELECT * FROM counted WHERE len(words) > 1 AND f >= 100
), absorbed AS (
  SELECT DISTINCT lang, longer[i : i + size - 1] AS words, f
  FROM (SELECT lang, words AS longer, f, size, unnest(range(1, len(words) - size + 2)) AS i FROM candidates, range(2, 5) sizes(size) WHERE size < len(words))
), cuts AS (
  SELECT *, words[1 : cut] AS first_part, words[cut + 1 :] AS rest
  FROM (SELECT lang, words, f, unnest(range(1, len(words))) AS cut FROM candidates c
        WHERE NOT EXISTS (FROM absorbed x WHERE x.lang = c.lang AND x.words = c.words AND 100 * x.f >= 100 * c.f))
), scored AS (
  SELECT c.lang, c.words, c.cut, c.f AS a, x.f AS l, y.f AS r, n, (1000::HUGEINT * c.f * n) // (x.f::HUGEINT * y.f) AS score
  FROM cuts c JOIN totals USING (lang)
  JOIN counted x ON x.lang = c.lang AND x.words = c.first_part
  JOIN counted y ON y.lang = c.lang AND y.words = c.rest
), best AS (
  SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY lang, words ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, array_to_string(words, ' ')) AS rank,
       array_to_string(words, ' ') AS phrase, a, l, r, n, score
FROM best QUALIFY rank <= 2000
"""
