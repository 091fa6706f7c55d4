-- Open status rows, status descending with NULL first, then start date.
SELECT s.position_id, trim(p.title, ' ') AS title, s.status, trim(p.company_name, ' ') AS company_name,
       p.salary, s.status_start_date, s.status_end_date, substr(s.comments, 1, 200) AS comments
FROM sendouts s LEFT JOIN positions p ON p.position_id = s.position_id
WHERE s.status_end_date IS NULL
ORDER BY s.status DESC NULLS FIRST, s.status_start_date ASC NULLS LAST
