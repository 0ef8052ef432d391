WITH d AS (
       SELECT doc FROM movie_docs
       WHERE doc IS NOT NULL AND regexp_matches(doc, '^\s*\{') AND json_valid(doc) AND json_type(doc) = 'OBJECT')
SELECT day_id, genre_id, movie_id, cust_id, app, device, os, payment_method, list_price, discount_type, discount_percent
FROM custsales
WHERE movie_id IN (SELECT TRY_CAST(doc->>'movie_id' AS BIGINT) FROM d)
