-- junior, else senior, else middle; case-sensitive title, lower-cased description.
SELECT position_id,
  CASE WHEN coalesce(contains(title, 'junior'), false) OR coalesce(contains(lower(description), 'junior'), false) THEN 'junior'
       WHEN coalesce(contains(title, 'senior'), false) OR coalesce(contains(lower(description), 'senior'), false) THEN 'senior'
       ELSE 'middle' END AS seniority
FROM positions
