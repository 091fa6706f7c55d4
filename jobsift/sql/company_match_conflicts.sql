-- Normalised names shared by rated companies, with how many offers they match.
WITH c AS (
  SELECT trim(lower(company_name), ' ') AS name, list_sort(list(company_id)) AS company_ids
  FROM company_ratings WHERE company_name IS NOT NULL GROUP BY 1 HAVING count(*) > 1
)
SELECT c.name, c.company_ids,
       (SELECT count(*) FROM positions p WHERE trim(lower(p.company_name), ' ') = c.name) AS offers
FROM c
