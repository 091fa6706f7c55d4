-- Company id of the single rated company with the same normalised name, else the stored one.
WITH c AS (
  SELECT trim(lower(company_name), ' ') AS cn, min(company_id) AS cid, count(*) AS n
  FROM company_ratings WHERE company_name IS NOT NULL GROUP BY 1
)
SELECT p.position_id, CASE WHEN c.n = 1 THEN c.cid ELSE p.company_id END AS company_id
FROM positions p LEFT JOIN c ON c.cn = trim(lower(p.company_name), ' ')
