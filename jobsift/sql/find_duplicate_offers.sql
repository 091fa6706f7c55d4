-- Rows ranked second or later by url within their (title, company) group.
SELECT position_id AS pos_id FROM (
  SELECT position_id, dense_rank() OVER (PARTITION BY title, company_name ORDER BY url) AS rk
  FROM positions WHERE title IS NOT NULL AND company_name IS NOT NULL
) WHERE rk > 1
