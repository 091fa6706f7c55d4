-- Offers that name a skill, per month, and their share of the offers that name any.
WITH named AS (
  SELECT date_trunc('month', run_date)::date AS month, url, trim(lower(unnest(key_words)), ' ') AS skill
  FROM offer_batches WHERE url <> ''
), seen AS (SELECT DISTINCT month, url, skill FROM named WHERE skill <> '')
SELECT month, skill, count(*) AS offers,
       count(*) / (SELECT count(DISTINCT url) FROM seen t WHERE t.month = s.month) AS share
FROM seen s GROUP BY month, skill
