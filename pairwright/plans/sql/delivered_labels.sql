-- The label of every valid delivered record. As text, a blob spells quotes and line ends as \xNN.
WITH files AS (
    SELECT replace(regexp_replace(csv_bytes::VARCHAR, '^\\xEF\\xBB\\xBF|(\\x0D)?\\x0A', chr(10), 'g'),
                   '\x22', '"') AS content
    FROM pair_files
), listed AS (
    SELECT regexp_extract_all(content, '("([^"]|"")*"?)?[^,\n]*(,("([^"]|"")*"?)?[^,\n]*)*') AS found FROM files
), records AS (
    SELECT unnest([record FOR record IN found IF record <> ''][2:]) AS record FROM listed
), cells AS (
    SELECT [regexp_replace(field, '^"([^"]*)"', '\1')
            FOR field IN regexp_extract_all(',' || record, ',(("([^"]|"")*"?)?[^,]*)', 1)] AS cell
    FROM records
)
SELECT try_cast(cell[6] AS INT) AS is_duplicate
FROM cells
WHERE len(cell) = 6 AND cell[6] IN ('', '0', '1')
  AND len([id FOR id IN cell[:3] IF id SIMILAR TO '[0-9]+' AND try_cast(id AS BIGINT) IS NOT NULL]) = 3
