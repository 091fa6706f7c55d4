-- Last keyed-state entry of nobsjobs pages whose b object has a title.
WITH emb AS (
  SELECT *, nullif(regexp_extract(html, '(?is)<script\b[^>]*\sid\s*=\s*"(__NEXT_DATA__|serverApp-state)"[^>]*>(.*?)</script>', 1), '') AS script_id,
         regexp_extract(html, '(?is)<script\b[^>]*\sid\s*=\s*"(__NEXT_DATA__|serverApp-state)"[^>]*>(.*?)</script>', 2) AS raw
  FROM captured_pages
),
docs AS (SELECT *, CASE WHEN script_id IS NOT NULL THEN raw END AS j FROM emb),
v AS (
  SELECT page_id, j FROM docs
  WHERE kind = 'detail' AND source_name = 'nobsjobs' AND json_valid(j) AND json_type(j) = 'OBJECT'
),
hits AS (
  SELECT page_id, j, list_filter(json_keys(j), lambda k:
           json_type(json_extract(j, '$."' || replace(k, '"', '\"') || '"'), '$.b') = 'OBJECT'
           AND list_contains(json_keys(json_extract(j, '$."' || replace(k, '"', '\"') || '"'), '$.b'), 'title')
         ) AS ks
  FROM v
)
SELECT page_id, ks[-1] AS entry_key,
       json_extract_string(json_extract(j, '$."' || replace(ks[-1], '"', '\"') || '"'), '$.b.title') AS title
FROM hits
