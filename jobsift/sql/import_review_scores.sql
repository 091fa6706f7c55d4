-- Stored scores after the accepted review sheets, latest sheet winning.
WITH rows AS (SELECT * FROM review_sheets WHERE position_id IS NOT NULL),
bad AS (
  SELECT sheet_id FROM rows GROUP BY sheet_id, position_id HAVING count(DISTINCT row_no) > 1
  UNION
  SELECT sheet_id FROM rows r WHERE NOT EXISTS (SELECT 1 FROM positions p WHERE p.position_id = r.position_id)
),
accepted AS (SELECT * FROM rows WHERE sheet_id NOT IN (SELECT sheet_id FROM bad)),
latest AS (
  SELECT position_id, value FROM (
    SELECT *, row_number() OVER (PARTITION BY position_id ORDER BY sheet_date DESC, sheet_id DESC) AS rn
    FROM accepted) WHERE rn = 1
)
SELECT position_id, value FROM assessed_scores a
WHERE a.position_id IS NULL OR a.position_id NOT IN (SELECT position_id FROM latest)
UNION ALL
SELECT position_id, CAST(round(value, 0) AS INTEGER) FROM latest
