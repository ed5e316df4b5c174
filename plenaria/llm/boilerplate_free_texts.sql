WITH lines AS (
    SELECT doc_id, source, unnest(string_split(text, chr(10))) AS line,
           unnest(range(len(string_split(text, chr(10))))) AS place
    FROM documents
    WHERE text <> ''
),
hosts AS (
    SELECT source, count(*) AS pages FROM documents GROUP BY source
),
boilerplate AS (
    SELECT l.source, line
    FROM lines l JOIN hosts h ON l.source IS NOT DISTINCT FROM h.source
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    GROUP BY l.source, line, pages
    HAVING count(DISTINCT doc_id) >= 5 AND count(DISTINCT doc_id) * 100 > pages
),
cleaned AS (
    SELECT doc_id, coalesce(string_agg(l.line, chr(10) ORDER BY place) FILTER (WHERE b.line IS NULL), '') AS rest,
           count(*) AS n_lines, count(b.line) AS n_dropped_lines
    FROM lines l LEFT JOIN boilerplate b ON l.source IS NOT DISTINCT FROM b.source AND l.line = b.line
    GROUP BY doc_id
)
SELECT doc_id, source, coalesce(rest, text) AS text, coalesce(n_lines, 0) AS n_lines,
       coalesce(n_dropped_lines, 0) AS n_dropped_lines
FROM documents LEFT JOIN cleaned USING (doc_id)
