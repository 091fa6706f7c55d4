-- Versions of each offer's content: records that differ from the one before them.
WITH seen AS (
  SELECT url, captured_at, listing_url, card_pos, title, description,
         CASE WHEN key_words IS NULL THEN NULL
              ELSE '{' || array_to_string(list_transform(key_words, lambda x:
                     CASE WHEN x IS NULL THEN 'NULL'
                          WHEN x = '' OR lower(x) = 'null' OR regexp_matches(x, '[ \t\n,{}"\\]')
                          THEN '"' || replace(replace(x, '\', '\\'), '"', '\"') || '"'
                          ELSE x END), ',') || '}' END AS key_words,
         category, salary, type_of_work, experience, employment_type, operating_mode, company_name
  FROM offer_batches WHERE url <> '' AND title IS DISTINCT FROM ''
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY captured_at, listing_url, card_pos, title NULLS LAST,
           description NULLS LAST, key_words NULLS LAST, category NULLS LAST, salary NULLS LAST,
           type_of_work NULLS LAST, experience NULLS LAST, employment_type NULLS LAST,
           operating_mode NULLS LAST, company_name NULLS LAST) AS n
  FROM seen
), changed AS (
  SELECT a.* FROM numbered a LEFT JOIN numbered b ON b.url = a.url AND b.n = a.n - 1
  WHERE b.n IS NULL OR row(a.title, a.description, a.key_words, a.category, a.salary, a.type_of_work, a.experience,
                           a.employment_type, a.operating_mode, a.company_name)
        IS DISTINCT FROM row(b.title, b.description, b.key_words, b.category, b.salary, b.type_of_work, b.experience,
                             b.employment_type, b.operating_mode, b.company_name)
)
SELECT url, row_number() OVER w AS version, captured_at AS valid_from, lead(captured_at) OVER w AS valid_to,
       title, description, key_words, category, salary, type_of_work, experience, employment_type, operating_mode,
       company_name
FROM changed WINDOW w AS (PARTITION BY url ORDER BY n)
