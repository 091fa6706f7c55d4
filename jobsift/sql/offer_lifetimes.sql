-- First and last sighting, runs, records and boards per URL.
SELECT url, min(run_date) AS first_run, max(run_date) AS last_run,
       count(DISTINCT run_date) AS runs_seen, count(*) AS records,
       count(DISTINCT source_name) AS sources,
       EXISTS (SELECT 1 FROM positions p WHERE p.url = o.url) AS stored
FROM offer_batches o WHERE url IS NOT NULL AND url <> '' GROUP BY url
