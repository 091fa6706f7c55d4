-- Salary ranges of techjobs detail pages run together.
WITH emb AS (
  SELECT *, nullif(regexp_extract(html, '(?is)<script\b[^>]*\sid\s*=\s*"(__NEXT_DATA__|serverApp-state)"[^>]*>(.*?)</script>', 1), '') AS script_id,
         regexp_extract(html, '(?is)<script\b[^>]*\sid\s*=\s*"(__NEXT_DATA__|serverApp-state)"[^>]*>(.*?)</script>', 2) AS raw
  FROM captured_pages
),
docs AS (SELECT *, CASE WHEN script_id IS NOT NULL THEN raw END AS j FROM emb),
v AS (
  SELECT page_id, url, json_extract(j, '$.props.pageProps.offer') AS offer
  FROM docs WHERE kind = 'detail' AND source_name = 'techjobs' AND json_valid(j)
)
SELECT page_id, url,
       CASE WHEN json_type(offer, '$.employmentTypes') = 'ARRAY' THEN
         array_to_string(list_transform(json_extract(offer, '$.employmentTypes[*]'), lambda e:
           coalesce(json_extract_string(e, '$.fromPln'), '') || ' - ' ||
           coalesce(json_extract_string(e, '$.toPln'), '')), '')
       ELSE '' END AS salary
FROM v WHERE offer IS NOT NULL AND json_type(offer) <> 'NULL'
