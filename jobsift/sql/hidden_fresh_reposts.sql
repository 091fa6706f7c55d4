-- Latest-date rows hidden by an older kept row of their group.
WITH ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY title, company_name ORDER BY url) AS rk
  FROM positions WHERE title IS NOT NULL AND company_name IS NOT NULL
)
SELECT d.position_id, d.url, d.date_registered, k.position_id AS kept_position_id,
       k.date_registered AS kept_date
FROM ranked d JOIN ranked k ON k.title = d.title AND k.company_name = d.company_name AND k.rk = 1
WHERE d.rk > 1 AND d.date_registered = (SELECT max(date_registered) FROM positions)
  AND (k.date_registered IS NULL OR k.date_registered < d.date_registered)
