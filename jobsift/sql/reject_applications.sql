-- Status history after rejection requests; every closed row gets a rejected row per request.
WITH req AS (
  SELECT position_id, request_id, requested_at, CAST(requested_at AS DATE) AS request_date, comment
  FROM rejection_requests WHERE position_id IS NOT NULL
),
first_req AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY position_id ORDER BY requested_at, request_id) AS rn FROM req)
  WHERE rn = 1
),
updated AS (
  SELECT s.*, (s.status_end_date IS NULL AND s.status IS NOT NULL AND s.status <> 'rejected'
               AND f.position_id IS NOT NULL) AS closed_now,
         f.request_date AS close_date, f.requested_at AS first_at, f.request_id AS first_id,
         f.comment AS first_comment
  FROM sendouts s LEFT JOIN first_req f ON f.position_id = s.position_id
),
base AS (
  SELECT sendout_id, position_id, applied_date, status, status_start_date,
         CASE WHEN closed_now THEN close_date ELSE status_end_date END AS status_end_date,
         hr_person, other_people, comments, closed_now, close_date, first_at, first_id, first_comment
  FROM updated
),
added AS (
  SELECT b.sendout_id, b.position_id, b.applied_date, b.hr_person, b.other_people,
         b.status_end_date AS start_date, r.requested_at, r.request_id, r.comment
  FROM base b JOIN req r ON r.position_id = b.position_id
  WHERE b.status_end_date IS NOT NULL
)
SELECT sendout_id, position_id, applied_date, status, status_start_date, status_end_date,
       hr_person, other_people, comments FROM base
UNION ALL
SELECT (SELECT coalesce(max(sendout_id), 0) FROM sendouts)
         + row_number() OVER (ORDER BY requested_at, request_id, sendout_id),
       position_id, applied_date, 'rejected', start_date, CAST(NULL AS DATE), hr_person,
       other_people, comment
FROM added
