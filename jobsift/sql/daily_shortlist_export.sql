-- The shortlist led by any stored score.
WITH RECURSIVE r AS (SELECT id_, pkey, pvalue FROM translate_rules WHERE pkey IS NOT NULL),
chain(original, cur, pos) AS (
  SELECT pkey, arg_min(pvalue, id_), min(id_) FROM r GROUP BY pkey
  UNION ALL
  SELECT c.original, r.pvalue, r.id_ FROM chain c JOIN r ON r.pkey = c.cur AND r.id_ > c.pos
  WHERE r.id_ = (SELECT min(r2.id_) FROM r r2 WHERE r2.pkey = c.cur AND r2.id_ > c.pos)
),
tmap AS (SELECT original, arg_max(cur, pos) AS translated FROM chain GROUP BY original),
tags AS (
SELECT position_id,
       coalesce(k_words_desc,
                nullif(concat_ws(',',
                    CASE WHEN contains(lower(description), 'sql') THEN 'sql' END,
                    CASE WHEN contains(lower(description), 'databricks') THEN 'databricks' END,
                    CASE WHEN contains(lower(description), 'python') THEN 'python' END,
                    CASE WHEN contains(lower(description), 'azure data factory')
                           OR contains(lower(description), 'adf') THEN 'ADF' END,
                    CASE WHEN contains(lower(description), 'migration') THEN 'migration' END,
                    CASE WHEN contains(lower(description), 'spark') THEN 'spark' END,
                    CASE WHEN contains(lower(description), 'higher education') THEN 'education' END,
                    CASE WHEN contains(lower(description), 'abgeschlossenes studium') THEN 'education' END,
                    CASE WHEN contains(lower(description), 'wykształcenie') THEN 'education' END), ''),
                'none') AS k_words_desc
FROM positions
),
bronze AS (
  SELECT p.position_id, p.company_id, p.title, p.description, p.key_words, t.k_words_desc, p.url,
         p.source_name, p.category, p.salary, p.date_registered, p.type_of_work, p.experience,
         p.employment_type, p.operating_mode, p.company_name
  FROM positions p JOIN tags t USING (position_id)
),
ranked AS (
  SELECT *, CASE WHEN title IS NULL OR company_name IS NULL THEN 1
                 ELSE dense_rank() OVER (PARTITION BY title, company_name ORDER BY url) END AS rk
  FROM bronze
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
),
companies AS (
  SELECT trim(lower(company_name), ' ') AS cn, min(company_id) AS cid, count(*) AS n
  FROM company_ratings WHERE company_name IS NOT NULL GROUP BY 1
),
resolved AS (
  SELECT s.position_id, CASE WHEN c.n = 1 THEN c.cid ELSE s.company_id END AS company_id, s.title,
         s.description, s.key_words, s.k_words_desc, s.url, s.source_name, s.category, s.salary,
         s.date_registered, s.type_of_work, s.experience, s.employment_type, s.operating_mode,
         s.company_name
  FROM silver s LEFT JOIN companies c ON c.cn = trim(lower(s.company_name), ' ')
),
latest AS (SELECT * FROM silver WHERE date_registered = (SELECT max(date_registered) FROM silver)),
rules AS (
  SELECT pcolumn, '%' || replace(lower(pkey), '\', '\\') || '%' AS pat FROM filter_rules
  WHERE plogic = 'exclude' AND pcolumn IN ('key_words', 'title', 'company', 'experience')
    AND pkey IS NOT NULL
),
flagged AS (
  SELECT DISTINCT l.position_id FROM latest l JOIN rules r ON
    lower(CASE r.pcolumn WHEN 'key_words' THEN l.key_words WHEN 'title' THEN l.title
                         WHEN 'company' THEN l.company_name ELSE l.experience END)
    LIKE r.pat ESCAPE '\'
),
gold AS (
  SELECT * FROM resolved
  WHERE date_registered = (SELECT max(date_registered) FROM resolved)
    AND position_id NOT IN (SELECT position_id FROM flagged)
)
SELECT a.value, g.position_id, g.company_id, g.title, g.description, g.key_words, g.k_words_desc, g.url, g.source_name, g.category, g.salary, g.date_registered, g.type_of_work, g.experience, g.employment_type, g.operating_mode, g.company_name FROM gold g LEFT JOIN assessed_scores a ON a.position_id = g.position_id
