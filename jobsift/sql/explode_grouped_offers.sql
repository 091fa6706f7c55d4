-- One row per offer group of the praca_hub listings.
WITH emb AS (
  SELECT *, nullif(regexp_extract(html, '(?is)<script\b[^>]*\sid\s*=\s*"(__NEXT_DATA__|serverApp-state)"[^>]*>(.*?)</script>', 1), '') AS script_id,
         regexp_extract(html, '(?is)<script\b[^>]*\sid\s*=\s*"(__NEXT_DATA__|serverApp-state)"[^>]*>(.*?)</script>', 2) AS raw
  FROM captured_pages
),
docs AS (SELECT *, CASE WHEN script_id IS NOT NULL THEN raw END AS j FROM emb),
v AS (
  SELECT page_id, json_extract(j, '$.props.pageProps.data.jobOffers.groupedOffers') AS arr
  FROM docs WHERE kind = 'listing' AND source_name = 'praca_hub' AND json_valid(j)
),
g AS (
  SELECT page_id, unnest(range(1, CAST(json_array_length(arr) AS BIGINT) + 1)) AS group_pos,
         unnest(json_extract(arr, '$[*]')) AS grp
  FROM v WHERE json_type(arr) = 'ARRAY'
)
SELECT page_id AS listing_page_id, CAST(group_pos AS INTEGER) AS group_pos,
       json_extract_string(grp, '$.offers[0].offerAbsoluteUri') AS url,
       CAST(coalesce(CASE WHEN json_type(grp, '$.offers') = 'ARRAY'
                          THEN json_array_length(grp, '$.offers') END, 0) AS INTEGER) AS n_urls,
       json_extract_string(grp, '$.jobTitle') AS title,
       json_extract_string(grp, '$.companyName') AS company_name
FROM g
