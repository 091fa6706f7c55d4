-- The latest run's valid records merged into the stored offers.
WITH rendered AS (SELECT *, CASE WHEN key_words IS NULL THEN NULL
            ELSE '{' || array_to_string(list_transform(key_words, lambda x:
                   CASE WHEN x IS NULL THEN 'NULL'
                        WHEN x = '' OR lower(x) = 'null' OR regexp_matches(x, '[ \t\n,{}"\\]')
                        THEN '"' || replace(replace(x, '\', '\\'), '"', '\"') || '"'
                        ELSE x END), ',') || '}' END AS key_words_text FROM offer_batches),
checked AS (SELECT *, list_filter([
          CASE WHEN url IS NULL OR url = '' THEN 'missing_url' END,
          CASE WHEN length(url) > 1000 THEN 'too_long_url' END,
          CASE WHEN length(title) > 500 THEN 'too_long_title' END,
          CASE WHEN length(key_words_text) > 2000 THEN 'too_long_key_words' END,
          CASE WHEN length(source_name) > 200 THEN 'too_long_source_name' END,
          CASE WHEN length(category) > 200 THEN 'too_long_category' END,
          CASE WHEN length(salary) > 200 THEN 'too_long_salary' END,
          CASE WHEN length(type_of_work) > 200 THEN 'too_long_type_of_work' END,
          CASE WHEN length(experience) > 200 THEN 'too_long_experience' END,
          CASE WHEN length(employment_type) > 200 THEN 'too_long_employment_type' END,
          CASE WHEN length(operating_mode) > 200 THEN 'too_long_operating_mode' END,
          CASE WHEN length(company_name) > 200 THEN 'too_long_company_name' END], lambda x: x IS NOT NULL) AS reasons FROM rendered),
valid AS (SELECT * FROM checked WHERE len(reasons) = 0 AND run_date = (SELECT max(run_date) FROM offer_batches)),
last AS (SELECT url, max(run_date) AS last_seen, min(run_date) AS first_seen FROM valid GROUP BY url),
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY captured_at, source_name NULLS LAST, listing_url, card_pos, title NULLS LAST, description NULLS LAST, key_words_text NULLS LAST, source_name NULLS LAST, category NULLS LAST, salary NULLS LAST, type_of_work NULLS LAST, experience NULLS LAST, employment_type NULLS LAST, operating_mode NULLS LAST, company_name NULLS LAST) AS rn FROM valid
  ) WHERE rn = 1
),
new AS (
  SELECT f.*, l.first_seen, l.last_seen FROM firsts f JOIN last l USING (url)
  WHERE NOT EXISTS (SELECT 1 FROM positions p WHERE p.url = f.url)
),
numbered AS (
  SELECT *, (SELECT coalesce(max(position_id), 0) FROM positions)
            + row_number() OVER (ORDER BY first_seen, url) AS new_id FROM new
)
SELECT p.position_id, p.company_id, p.title, p.description, p.key_words, p.k_words_desc, p.url,
       p.source_name, p.category, p.salary, coalesce(l.last_seen, p.date_registered) AS date_registered,
       p.type_of_work, p.experience, p.employment_type, p.operating_mode, p.company_name
FROM positions p LEFT JOIN last l USING (url)
UNION ALL
SELECT new_id, NULL, title, description, key_words_text, NULL, url, source_name, category, salary,
       numbered.last_seen, type_of_work, experience, employment_type, operating_mode, company_name
FROM numbered
