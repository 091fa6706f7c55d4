WITH RECURSIVE r AS (SELECT id_, pkey, pvalue FROM translate_rules WHERE pkey IS NOT NULL),
chain(original, cur, pos) AS (
  SELECT pkey, arg_min(pvalue, id_), min(id_) FROM r GROUP BY pkey
  UNION ALL
  SELECT c.original, r.pvalue, r.id_ FROM chain c JOIN r ON r.pkey = c.cur AND r.id_ > c.pos
  WHERE r.id_ = (SELECT min(r2.id_) FROM r r2 WHERE r2.pkey = c.cur AND r2.id_ > c.pos)
),
tmap AS (SELECT original, arg_max(cur, pos) AS translated FROM chain GROUP BY original)
SELECT o.original,
       CASE WHEN m.original IS NOT NULL THEN m.translated ELSE o.original END AS translated,
       (CASE WHEN m.original IS NOT NULL THEN m.translated ELSE o.original END) IS NULL
       OR (CASE WHEN m.original IS NOT NULL THEN m.translated ELSE o.original END) <> o.original AS changed
FROM (SELECT DISTINCT v AS original FROM (
        SELECT trim(type_of_work, ' ') AS v FROM positions UNION ALL
        SELECT trim(experience, ' ') FROM positions UNION ALL
        SELECT trim(employment_type, ' ') FROM positions UNION ALL
        SELECT trim(operating_mode, ' ') FROM positions) WHERE v IS NOT NULL) o
LEFT JOIN tmap m ON m.original = o.original
