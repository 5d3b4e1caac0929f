-- Each record of each staged file as a list of fields. The header is record 0.
SELECT
    file_name,
    feed,
    place - 1 AS record_no,
    list_transform(
        regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
        lambda field: nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
    ) AS fields
FROM staged_files,
    unnest(regexp_extract_all(
        regexp_replace(content, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\r\n])+'
    )) WITH ORDINALITY AS records (record, place)
