-- Skill lists as brace text.
SELECT run_date, listing_url, card_pos, captured_at, url,
       CASE WHEN key_words IS NULL THEN NULL
            ELSE '{' || array_to_string(list_transform(key_words, lambda x:
                   CASE WHEN x IS NULL THEN 'NULL'
                        WHEN x = '' OR lower(x) = 'null' OR regexp_matches(x, '[ \t\n,{}"\\]')
                        THEN '"' || replace(replace(x, '\', '\\'), '"', '\"') || '"'
                        ELSE x END), ',') || '}' END AS key_words_text
FROM offer_batches
