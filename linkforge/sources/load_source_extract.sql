-- One typed cell per decoded row and field of every query with a schema.
WITH dpages AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY query_id, page_no ORDER BY page_id) AS k FROM source_pages) WHERE k = 1
), parsed AS (
  SELECT page_id, query_id, page_no,
         CASE WHEN json_valid(payload) THEN from_json(payload, '{"schema":{"fields":[{"name":"VARCHAR","type":"VARCHAR"}]},"rows":[{"f":[{"v":"VARCHAR"}]}]}') END AS doc
  FROM dpages
), fields AS (
  SELECT query_id, arg_min(doc.schema.fields, struct_pack(p := page_no, i := page_id)) AS fields
  FROM parsed WHERE doc.schema.fields IS NOT NULL GROUP BY query_id
), counted AS (
  SELECT p.*, f.fields, len(p.doc.rows) AS n FROM parsed p JOIN fields f USING (query_id) WHERE len(p.doc.rows) > 0
), offs AS (
  SELECT *, coalesce(sum(n) OVER (PARTITION BY query_id ORDER BY page_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
  FROM counted
), numbered AS (
  SELECT query_id, CAST(off + i - 1 AS BIGINT) AS row_no, fields,
         coalesce(list_transform(doc.rows[i].f, lambda c: c.v), []) AS cells
  FROM (SELECT *, unnest(range(1, n + 1)) AS i FROM offs)
), cells AS (
  SELECT query_id, row_no, CAST(j - 1 AS INTEGER) AS field_no, fields[j].name AS field_name,
         coalesce(fields[j].type, 'STRING') AS field_type, cells[j] AS value
  FROM (SELECT *, unnest(range(1, len(fields) + 1)) AS j FROM numbered)
)
SELECT query_id, row_no, field_no, field_name, field_type, value,
       CASE WHEN upper(field_type) IN ('INT64', 'INTEGER') THEN CASE WHEN regexp_matches(regexp_replace(value, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace(value, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS BIGINT) END END AS value_long,
       CASE WHEN upper(field_type) IN ('FLOAT64', 'FLOAT', 'NUMERIC', 'BIGNUMERIC') THEN CASE WHEN regexp_matches(regexp_replace(value, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') OR regexp_matches(regexp_replace(value, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '^[+-]?(NaN|Infinity)$') THEN TRY_CAST(regexp_replace(value, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END END AS value_double,
       CASE WHEN upper(field_type) IN ('BOOL', 'BOOLEAN') THEN CASE WHEN lower(regexp_replace(value, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) IN ('true','t','yes','y','1') THEN true WHEN lower(regexp_replace(value, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) IN ('false','f','no','n','0') THEN false END END AS value_bool
FROM cells
