-- Titles seen for stored URLs that differ from the stored one.
SELECT p.position_id, o.url, p.title AS stored_title, o.title AS seen_title,
       min(o.run_date) AS first_seen, max(o.run_date) AS last_seen
FROM offer_batches o JOIN positions p ON p.url = o.url
WHERE o.title IS DISTINCT FROM p.title
GROUP BY p.position_id, o.url, p.title, o.title
