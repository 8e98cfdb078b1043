WITH toks AS (
  SELECT doc_id,
         CASE WHEN regexp_replace(text, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') = '' THEN []
              ELSE regexp_split_to_array(regexp_replace(text, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '[ \t\n\x0B\f\r]+') END AS t
  FROM documents WHERE text IS NOT NULL
), records AS (
  SELECT unnest(t[1:len(t)-2]) AS w1, unnest(t[2:len(t)-1]) AS w2, unnest(t[3:len(t)]) AS w3,
         CAST(2000 + doc_id % 10 AS INTEGER) AS year, CAST(1 AS BIGINT) AS occurrences
  FROM toks WHERE len(t) >= 3
)
SELECT w1, w2, w3, year, occurrences FROM records
