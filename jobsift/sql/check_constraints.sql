-- Every violation of the declared not-null, length, key and reference rules.
SELECT * FROM (
SELECT 'positions', 'not_null', 'position_id', CAST(NULL AS VARCHAR) FROM positions WHERE position_id IS NULL
UNION ALL
SELECT 'positions', 'not_null', 'url', CAST(NULL AS VARCHAR) FROM positions WHERE url IS NULL
UNION ALL
SELECT 'company_ratings', 'not_null', 'company_id', CAST(NULL AS VARCHAR) FROM company_ratings WHERE company_id IS NULL
UNION ALL
SELECT 'company_ratings', 'not_null', 'company_name', CAST(NULL AS VARCHAR) FROM company_ratings WHERE company_name IS NULL
UNION ALL
SELECT 'translate_rules', 'not_null', 'id_', CAST(NULL AS VARCHAR) FROM translate_rules WHERE id_ IS NULL
UNION ALL
SELECT 'filter_rules', 'not_null', 'id_', CAST(NULL AS VARCHAR) FROM filter_rules WHERE id_ IS NULL
UNION ALL
SELECT 'sendouts', 'not_null', 'sendout_id', CAST(NULL AS VARCHAR) FROM sendouts WHERE sendout_id IS NULL
UNION ALL
SELECT 'positions', 'too_long', 'url', CAST(position_id AS VARCHAR) FROM positions WHERE length(url) > 1000
UNION ALL
SELECT 'positions', 'too_long', 'title', CAST(position_id AS VARCHAR) FROM positions WHERE length(title) > 500
UNION ALL
SELECT 'positions', 'too_long', 'key_words', CAST(position_id AS VARCHAR) FROM positions WHERE length(key_words) > 2000
UNION ALL
SELECT 'positions', 'too_long', 'k_words_desc', CAST(position_id AS VARCHAR) FROM positions WHERE length(k_words_desc) > 300
UNION ALL
SELECT 'positions', 'too_long', 'source_name', CAST(position_id AS VARCHAR) FROM positions WHERE length(source_name) > 200
UNION ALL
SELECT 'positions', 'too_long', 'category', CAST(position_id AS VARCHAR) FROM positions WHERE length(category) > 200
UNION ALL
SELECT 'positions', 'too_long', 'salary', CAST(position_id AS VARCHAR) FROM positions WHERE length(salary) > 200
UNION ALL
SELECT 'positions', 'too_long', 'type_of_work', CAST(position_id AS VARCHAR) FROM positions WHERE length(type_of_work) > 200
UNION ALL
SELECT 'positions', 'too_long', 'experience', CAST(position_id AS VARCHAR) FROM positions WHERE length(experience) > 200
UNION ALL
SELECT 'positions', 'too_long', 'employment_type', CAST(position_id AS VARCHAR) FROM positions WHERE length(employment_type) > 200
UNION ALL
SELECT 'positions', 'too_long', 'operating_mode', CAST(position_id AS VARCHAR) FROM positions WHERE length(operating_mode) > 200
UNION ALL
SELECT 'positions', 'too_long', 'company_name', CAST(position_id AS VARCHAR) FROM positions WHERE length(company_name) > 200
UNION ALL
SELECT 'company_ratings', 'too_long', 'company_name', CAST(company_id AS VARCHAR) FROM company_ratings WHERE length(company_name) > 200
UNION ALL
SELECT 'company_ratings', 'too_long', 'score_source', CAST(company_id AS VARCHAR) FROM company_ratings WHERE length(score_source) > 200
UNION ALL
SELECT 'company_ratings', 'too_long', 'company_size', CAST(company_id AS VARCHAR) FROM company_ratings WHERE length(company_size) > 100
UNION ALL
SELECT 'company_ratings', 'too_long', 'comment', CAST(company_id AS VARCHAR) FROM company_ratings WHERE length(comment) > 300
UNION ALL
SELECT 'filter_rules', 'too_long', 'pkey', CAST(id_ AS VARCHAR) FROM filter_rules WHERE length(pkey) > 50
UNION ALL
SELECT 'filter_rules', 'too_long', 'pvalue', CAST(id_ AS VARCHAR) FROM filter_rules WHERE length(pvalue) > 50
UNION ALL
SELECT 'filter_rules', 'too_long', 'plogic', CAST(id_ AS VARCHAR) FROM filter_rules WHERE length(plogic) > 10
UNION ALL
SELECT 'filter_rules', 'too_long', 'pcolumn', CAST(id_ AS VARCHAR) FROM filter_rules WHERE length(pcolumn) > 50
UNION ALL
SELECT 'sendouts', 'too_long', 'status', CAST(sendout_id AS VARCHAR) FROM sendouts WHERE length(status) > 50
UNION ALL
SELECT 'sendouts', 'too_long', 'hr_person', CAST(sendout_id AS VARCHAR) FROM sendouts WHERE length(hr_person) > 500
UNION ALL
SELECT 'sendouts', 'too_long', 'other_people', CAST(sendout_id AS VARCHAR) FROM sendouts WHERE length(other_people) > 500
UNION ALL
SELECT 'sendouts', 'too_long', 'comments', CAST(sendout_id AS VARCHAR) FROM sendouts WHERE length(comments) > 2000
UNION ALL
SELECT 'positions', 'duplicate', 'position_id', CAST(position_id AS VARCHAR) FROM positions WHERE position_id IS NOT NULL GROUP BY position_id HAVING count(*) > 1
UNION ALL
SELECT 'positions', 'duplicate', 'url', CAST(url AS VARCHAR) FROM positions WHERE url IS NOT NULL GROUP BY url HAVING count(*) > 1
UNION ALL
SELECT 'company_ratings', 'duplicate', 'company_id', CAST(company_id AS VARCHAR) FROM company_ratings WHERE company_id IS NOT NULL GROUP BY company_id HAVING count(*) > 1
UNION ALL
SELECT 'company_ratings', 'duplicate', 'company_name', CAST(company_name AS VARCHAR) FROM company_ratings WHERE company_name IS NOT NULL GROUP BY company_name HAVING count(*) > 1
UNION ALL
SELECT 'translate_rules', 'duplicate', 'id_', CAST(id_ AS VARCHAR) FROM translate_rules WHERE id_ IS NOT NULL GROUP BY id_ HAVING count(*) > 1
UNION ALL
SELECT 'filter_rules', 'duplicate', 'id_', CAST(id_ AS VARCHAR) FROM filter_rules WHERE id_ IS NOT NULL GROUP BY id_ HAVING count(*) > 1
UNION ALL
SELECT 'sendouts', 'duplicate', 'sendout_id', CAST(sendout_id AS VARCHAR) FROM sendouts WHERE sendout_id IS NOT NULL GROUP BY sendout_id HAVING count(*) > 1
UNION ALL
SELECT 'assessed_scores', 'duplicate', 'position_id', CAST(position_id AS VARCHAR) FROM assessed_scores WHERE position_id IS NOT NULL GROUP BY position_id HAVING count(*) > 1
UNION ALL
SELECT DISTINCT 'positions', 'missing_ref', 'company_id', CAST(company_id AS VARCHAR) FROM positions x WHERE company_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM company_ratings y WHERE y.company_id = x.company_id)
UNION ALL
SELECT DISTINCT 'assessed_scores', 'missing_ref', 'position_id', CAST(position_id AS VARCHAR) FROM assessed_scores x WHERE position_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM positions y WHERE y.position_id = x.position_id)
UNION ALL
SELECT DISTINCT 'sendouts', 'missing_ref', 'position_id', CAST(position_id AS VARCHAR) FROM sendouts x WHERE position_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM positions y WHERE y.position_id = x.position_id)
) AS v(table_name, "check", column_name, row_key)
