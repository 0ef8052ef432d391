WITH d AS (
       SELECT doc FROM movie_docs
       WHERE doc IS NOT NULL AND regexp_matches(doc, '^\s*\{') AND json_valid(doc) AND json_type(doc) = 'OBJECT'),
     a AS (
       SELECT DISTINCT movie_id, cust_id FROM custsales
       WHERE movie_id IN (SELECT TRY_CAST(doc->>'movie_id' AS BIGINT) FROM d)),
     n AS (SELECT movie_id, count(*) AS n FROM a GROUP BY movie_id),
     p AS (
       SELECT x.movie_id AS seed_id, y.movie_id, count(*) AS "both"
       FROM a x JOIN a y ON x.cust_id = y.cust_id AND x.movie_id <> y.movie_id GROUP BY ALL),
     s AS (
       SELECT p.*, "both" / (s.n + m.n - "both") AS similarity
       FROM p JOIN n s ON s.movie_id = p.seed_id JOIN n m ON m.movie_id = p.movie_id)
SELECT seed_id, row_number() OVER (PARTITION BY seed_id ORDER BY similarity DESC, movie_id)::INT AS rank,
       movie_id, "both", similarity
FROM s QUALIFY rank <= 10
