-- Tags from the lower-cased description, in rule order; stored tags win.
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
