-- Typed columns of the seven-field extracts.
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
), want AS (
  SELECT query_id FROM fields
  WHERE list_transform(fields, lambda f: struct_pack(n := f.name, t := f.type)) =
        [struct_pack(n := 'account_id', t := 'STRING'), struct_pack(n := 'campaign_id', t := 'INT64'),
         struct_pack(n := 'limit_amount', t := 'NUMERIC'), struct_pack(n := 'score', t := 'FLOAT64'),
         struct_pack(n := 'eligible', t := 'BOOL'), struct_pack(n := 'due_date', t := 'DATE'),
         struct_pack(n := 'segment', t := CAST(NULL AS VARCHAR))]
)
SELECT query_id, row_no, cells[1] AS account_id, CASE WHEN regexp_matches(regexp_replace(cells[2], '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace(cells[2], '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS BIGINT) END AS campaign_id,
       CASE WHEN regexp_matches(regexp_replace(cells[3], '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') OR regexp_matches(regexp_replace(cells[3], '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '^[+-]?(NaN|Infinity)$') THEN TRY_CAST(regexp_replace(cells[3], '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END AS limit_amount, CASE WHEN regexp_matches(regexp_replace(cells[4], '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') OR regexp_matches(regexp_replace(cells[4], '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '^[+-]?(NaN|Infinity)$') THEN TRY_CAST(regexp_replace(cells[4], '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END AS score, CASE WHEN lower(regexp_replace(cells[5], '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) IN ('true','t','yes','y','1') THEN true WHEN lower(regexp_replace(cells[5], '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) IN ('false','f','no','n','0') THEN false END AS eligible,
       cells[6] AS due_date, cells[7] AS segment
FROM numbered WHERE query_id IN (SELECT query_id FROM want)
