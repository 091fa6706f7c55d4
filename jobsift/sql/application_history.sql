-- Every status row with the offer title, company and salary.
SELECT p.title, s.status, p.company_name, p.salary, s.status_start_date, s.status_end_date,
       substr(s.comments, 1, 200) AS comments
FROM sendouts s LEFT JOIN positions p ON p.position_id = s.position_id
