-- Paragraph and two bullet lists of praca_hub detail pages.
WITH emb AS (
  SELECT *, nullif(regexp_extract(html, '(?is)<script\b[^>]*\sid\s*=\s*"(__NEXT_DATA__|serverApp-state)"[^>]*>(.*?)</script>', 1), '') AS script_id,
         regexp_extract(html, '(?is)<script\b[^>]*\sid\s*=\s*"(__NEXT_DATA__|serverApp-state)"[^>]*>(.*?)</script>', 2) AS raw
  FROM captured_pages
),
docs AS (SELECT *, CASE WHEN script_id IS NOT NULL THEN raw END AS j FROM emb),
v AS (
  SELECT page_id, url, json_extract(j, '$.props.pageProps.dehydratedState.queries[0].state.data') AS d
  FROM docs WHERE kind = 'detail' AND source_name = 'praca_hub' AND json_valid(j)
)
SELECT page_id, url,
       coalesce(json_extract_string(d, '$.sections[1].model.paragraphs[0]'), '') || chr(10) ||
       CASE WHEN json_type(d, '$.sections[2].model.bullets') = 'ARRAY' THEN
         '[' || array_to_string(list_transform(json_extract_string(d, '$.sections[2].model.bullets[*]'), lambda x: chr(39) || x || chr(39)), ', ') || ']'
       ELSE '' END || chr(10) ||
       CASE WHEN json_type(d, '$.sections[3].subSections[0].model.bullets') = 'ARRAY' THEN
         '[' || array_to_string(list_transform(json_extract_string(d, '$.sections[3].subSections[0].model.bullets[*]'), lambda x: chr(39) || x || chr(39)), ', ') || ']'
       ELSE '' END AS description
FROM v
