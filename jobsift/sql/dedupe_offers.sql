-- Rows kept by deduplication: outside any group, or ranked first by url in their group.
SELECT position_id FROM (
  SELECT position_id, title, company_name,
         dense_rank() OVER (PARTITION BY title, company_name ORDER BY url) AS rk
  FROM positions
) WHERE title IS NULL OR company_name IS NULL OR rk = 1
