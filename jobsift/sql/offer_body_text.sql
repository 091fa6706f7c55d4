-- Plain text of the techjobs offer body: tags stripped, entities decoded.
WITH emb AS (
  SELECT *, nullif(regexp_extract(html, '(?is)<script\b[^>]*\sid\s*=\s*"(__NEXT_DATA__|serverApp-state)"[^>]*>(.*?)</script>', 1), '') AS script_id,
         regexp_extract(html, '(?is)<script\b[^>]*\sid\s*=\s*"(__NEXT_DATA__|serverApp-state)"[^>]*>(.*?)</script>', 2) AS raw
  FROM captured_pages
),
docs AS (SELECT *, CASE WHEN script_id IS NOT NULL THEN raw END AS j FROM emb),
v AS (
  SELECT page_id, url, json_extract_string(j, '$.props.pageProps.offer.body') AS body
  FROM docs WHERE kind = 'detail' AND source_name = 'techjobs' AND json_valid(j)
),
stripped AS (
  SELECT page_id, url,
         regexp_replace(regexp_replace(regexp_replace(body,
           '(?is)<script\b.*?</script>', '', 'g'), '(?is)<style\b.*?</style>', '', 'g'),
           '<[^>]*>', '', 'g') AS t
  FROM v
)
SELECT page_id, url,
       coalesce(replace(replace(replace(replace(replace(replace(t,
         '&quot;', '"'), '&middot;', chr(183)), '&copy;', chr(169)), '&lt;', '<'), '&gt;', '>'),
         '&amp;', '&'), '') AS description
FROM stripped
