-- (company, title) groups of more than one row.
SELECT company_name, title, count(*) AS n FROM positions GROUP BY company_name, title HAVING count(*) > 1
