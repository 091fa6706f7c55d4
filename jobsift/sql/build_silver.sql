-- Deduplicated, trimmed and translated stored offers.
WITH RECURSIVE r AS (SELECT id_, pkey, pvalue FROM translate_rules WHERE pkey IS NOT NULL),
chain(original, cur, pos) AS (
  SELECT pkey, arg_min(pvalue, id_), min(id_) FROM r GROUP BY pkey
  UNION ALL
  SELECT c.original, r.pvalue, r.id_ FROM chain c JOIN r ON r.pkey = c.cur AND r.id_ > c.pos
  WHERE r.id_ = (SELECT min(r2.id_) FROM r r2 WHERE r2.pkey = c.cur AND r2.id_ > c.pos)
),
tmap AS (SELECT original, arg_max(cur, pos) AS translated FROM chain GROUP BY original),
ranked AS (
  SELECT *, CASE WHEN title IS NULL OR company_name IS NULL THEN 1
                 ELSE dense_rank() OVER (PARTITION BY title, company_name ORDER BY url) END AS rk
  FROM positions
),
kept AS (SELECT * FROM ranked WHERE rk = 1),
trimmed AS (
  SELECT position_id, company_id, title, description, key_words, k_words_desc, url, source_name,
         category, salary, date_registered, trim(type_of_work, ' ') AS type_of_work,
         trim(experience, ' ') AS experience, trim(employment_type, ' ') AS employment_type,
         trim(operating_mode, ' ') AS operating_mode, company_name
  FROM kept
),
silver AS (
  SELECT t.position_id, t.company_id, t.title, t.description, t.key_words, t.k_words_desc, t.url,
         t.source_name, t.category, t.salary, t.date_registered,
         CASE WHEN m1.original IS NOT NULL THEN m1.translated ELSE t.type_of_work END AS type_of_work,
         CASE WHEN m2.original IS NOT NULL THEN m2.translated ELSE t.experience END AS experience,
         CASE WHEN m3.original IS NOT NULL THEN m3.translated ELSE t.employment_type END AS employment_type,
         CASE WHEN m4.original IS NOT NULL THEN m4.translated ELSE t.operating_mode END AS operating_mode,
         t.company_name
  FROM trimmed t
  LEFT JOIN tmap m1 ON m1.original = t.type_of_work
  LEFT JOIN tmap m2 ON m2.original = t.experience
  LEFT JOIN tmap m3 ON m3.original = t.employment_type
  LEFT JOIN tmap m4 ON m4.original = t.operating_mode
)
SELECT position_id, company_id, title, description, key_words, k_words_desc, url, source_name, category, salary, date_registered, type_of_work, experience, employment_type, operating_mode, company_name FROM silver
