-- New URLs numbered above the stored ids by first valid run, then url.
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
valid AS (SELECT * FROM checked WHERE len(reasons) = 0),
new AS (
  SELECT url, min(run_date) AS first_seen FROM valid v
  WHERE NOT EXISTS (SELECT 1 FROM positions p WHERE p.url = v.url) GROUP BY url
)
SELECT url, (SELECT coalesce(max(position_id), 0) FROM positions)
            + row_number() OVER (ORDER BY first_seen, url) AS position_id
FROM new
