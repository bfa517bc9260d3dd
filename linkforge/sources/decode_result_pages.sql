-- Named columns from two-field audience responses, short rows padded.
WITH parsed AS (
  SELECT page_id, query_id, page_no,
         CASE WHEN json_valid(payload) THEN from_json(payload, '{"schema":{"fields":[{"name":"VARCHAR","type":"VARCHAR"}]},"rows":[{"f":[{"v":"VARCHAR"}]}]}') END AS doc
  FROM source_pages
), fields AS (
  SELECT query_id, arg_min(doc.schema.fields, struct_pack(p := page_no, i := page_id)) AS fields
  FROM parsed WHERE doc.schema.fields IS NOT NULL GROUP BY query_id
), prow AS (
  SELECT page_id, query_id, page_no, CAST(i - 1 AS INTEGER) AS row_in_page,
         coalesce(list_transform(doc.rows[i].f, lambda c: c.v), []) AS cells
  FROM (SELECT *, unnest(range(1, len(doc.rows) + 1)) AS i FROM parsed WHERE len(doc.rows) > 0)
), q AS (
  SELECT query_id FROM fields WHERE list_transform(fields, lambda f: f.name) = ['account_id', 'campaign_id']
)
SELECT page_id, query_id, page_no, row_in_page, cells[1] AS account_id, cells[2] AS campaign_id_raw
FROM prow WHERE query_id IN (SELECT query_id FROM q)
