WITH d AS (
       SELECT doc FROM movie_docs
       WHERE doc IS NOT NULL AND NOT regexp_matches(doc, '^\s*$') AND regexp_matches(doc, '^\s*\{')
         AND json_valid(doc) AND json_type(doc) = 'OBJECT'),
     shredded AS (
       SELECT
         CASE WHEN json_type(doc, '$.movie_id') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
              THEN TRY_CAST(TRY_CAST(doc->>'movie_id' AS DOUBLE) AS BIGINT) END AS movie_id,
         CASE WHEN json_type(doc, '$.title') = 'VARCHAR' THEN doc->>'title' END AS title,
         CASE WHEN json_type(doc, '$.budget') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
              THEN TRY_CAST(doc->>'budget' AS DOUBLE) END AS budget,
         CASE WHEN json_type(doc, '$.gross') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
              THEN TRY_CAST(doc->>'gross' AS DOUBLE) END AS gross,
         CASE WHEN json_type(doc, '$.list_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
              THEN TRY_CAST(doc->>'list_price' AS DOUBLE) END AS list_price,
         CASE WHEN json_type(doc, '$.genre') = 'ARRAY' THEN from_json(doc->'genre', '["VARCHAR"]') END AS genre,
         CASE WHEN json_type(doc, '$.sku') = 'VARCHAR' THEN doc->>'sku' END AS sku,
         CASE WHEN json_type(doc, '$.year') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
              THEN TRY_CAST(TRY_CAST(doc->>'year' AS DOUBLE) AS BIGINT) END AS year,
         CASE WHEN json_type(doc, '$.opening_date') = 'VARCHAR'
              THEN TRY_CAST(try_strptime(doc->>'opening_date', '%Y-%m-%d') AS DATE) END AS opening_date,
         CASE WHEN json_type(doc, '$.views') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
              THEN TRY_CAST(TRY_CAST(doc->>'views' AS DOUBLE) AS BIGINT) END AS views,
         CASE WHEN json_type(doc, '$.cast') = 'ARRAY' THEN from_json(doc->'cast', '["VARCHAR"]') END AS "cast",
         CASE WHEN json_type(doc, '$.crew') = 'ARRAY'
              THEN from_json(doc->'crew', '[{"job": "VARCHAR", "names": ["VARCHAR"]}]') END AS crew,
         CASE WHEN json_type(doc, '$.studio') = 'ARRAY' THEN from_json(doc->'studio', '["VARCHAR"]') END AS studio,
         CASE WHEN json_type(doc, '$.main_subject') = 'VARCHAR' THEN doc->>'main_subject' END AS main_subject,
         CASE WHEN json_type(doc, '$.awards') = 'ARRAY' THEN from_json(doc->'awards', '["VARCHAR"]') END AS awards,
         CASE WHEN json_type(doc, '$.nominations') = 'ARRAY' THEN from_json(doc->'nominations', '["VARCHAR"]') END AS nominations,
         CASE WHEN json_type(doc, '$.runtime') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
              THEN TRY_CAST(TRY_CAST(doc->>'runtime' AS DOUBLE) AS BIGINT) END AS runtime,
         CASE WHEN json_type(doc, '$.summary') = 'VARCHAR' THEN doc->>'summary' END AS summary,
         doc
       FROM d),
     corpus AS (
       SELECT * FROM shredded WHERE movie_id IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY views DESC NULLS LAST, doc DESC) = 1),
     customer AS (SELECT c.cust_id FROM customer_contact c JOIN customer_extension e ON c.cust_id = e.cust_id),
     pk_contact AS (SELECT coalesce(sum(n), 0) AS v FROM (SELECT count(*) AS n FROM customer_contact GROUP BY cust_id HAVING count(*) > 1 OR cust_id IS NULL)),
     pk_ext AS (SELECT coalesce(sum(n), 0) AS v FROM (SELECT count(*) AS n FROM customer_extension GROUP BY cust_id HAVING count(*) > 1 OR cust_id IS NULL)),
     pk_seg AS (SELECT coalesce(sum(n), 0) AS v FROM (SELECT count(*) AS n FROM customer_segment GROUP BY segment_id HAVING count(*) > 1 OR segment_id IS NULL)),
     pk_genre AS (SELECT coalesce(sum(n), 0) AS v FROM (SELECT count(*) AS n FROM genre GROUP BY genre_id HAVING count(*) > 1 OR genre_id IS NULL)),
     pk_pizza AS (SELECT coalesce(sum(n), 0) AS v FROM (SELECT count(*) AS n FROM pizza_location GROUP BY pizza_loc_id HAVING count(*) > 1 OR pizza_loc_id IS NULL)),
     pk_customer AS (SELECT coalesce(sum(n), 0) AS v FROM (SELECT count(*) AS n FROM customer GROUP BY cust_id HAVING count(*) > 1 OR cust_id IS NULL)),
     pk_movie AS (SELECT coalesce(sum(n), 0) AS v FROM (SELECT count(*) AS n FROM shredded GROUP BY movie_id HAVING count(*) > 1 OR movie_id IS NULL)),
     pk_sales AS (SELECT coalesce(sum(n), 0) AS v FROM (SELECT count(*) AS n FROM custsales GROUP BY cust_id, movie_id, day_id
                  HAVING count(*) > 1 OR cust_id IS NULL OR movie_id IS NULL OR day_id IS NULL)),
     fk_ext AS (SELECT count(*) AS v FROM customer_extension WHERE segment_id IS NOT NULL
                AND segment_id NOT IN (SELECT segment_id FROM customer_segment WHERE segment_id IS NOT NULL)),
     fk_sales AS (SELECT count(*) AS v FROM custsales s
                  WHERE (s.movie_id IS NOT NULL AND s.movie_id NOT IN (SELECT movie_id FROM shredded WHERE movie_id IS NOT NULL))
                     OR (s.cust_id IS NOT NULL AND s.cust_id NOT IN (SELECT cust_id FROM customer WHERE cust_id IS NOT NULL))
                     OR (s.genre_id IS NOT NULL AND s.genre_id NOT IN (SELECT genre_id FROM genre WHERE genre_id IS NOT NULL))),
     js_docs AS (SELECT count(*) AS v FROM movie_docs WHERE doc IS NOT NULL AND NOT json_valid(doc)),
     js_usage AS (SELECT count(*) AS v FROM usage_snapshots WHERE usage_payload IS NOT NULL AND NOT json_valid(usage_payload))
SELECT table_name, seq::INT AS seq, "rows"::BIGINT AS "rows", pk_violations::BIGINT AS pk_violations,
       fk_violations::BIGINT AS fk_violations, json_violations::BIGINT AS json_violations FROM (VALUES
  ('GENRE', 1, (SELECT count(*) FROM genre), (SELECT v FROM pk_genre), 0, 0),
  ('CUSTOMER_SEGMENT', 1, (SELECT count(*) FROM customer_segment), (SELECT v FROM pk_seg), 0, 0),
  ('CUSTOMER_CONTACT', 1, (SELECT count(*) FROM customer_contact), (SELECT v FROM pk_contact), 0, 0),
  ('CUSTOMER_EXTENSION', 1, (SELECT count(*) FROM customer_extension), (SELECT v FROM pk_ext), (SELECT v FROM fk_ext), 0),
  ('MOVIE_DOCS', 1, (SELECT count(*) FROM movie_docs), 0, 0, (SELECT v FROM js_docs)),
  ('PIZZA_LOCATION', 1, (SELECT count(*) FROM pizza_location), (SELECT v FROM pk_pizza), 0, 0),
  ('RATE_CARD', 1, (SELECT count(*) FROM rate_card), 0, 0, 0),
  ('USAGE_SNAPSHOTS', 1, (SELECT count(*) FROM usage_snapshots), 0, 0, (SELECT v FROM js_usage)),
  ('DATABASE_METRICS', 1, (SELECT count(*) FROM database_metrics), 0, 0, 0),
  ('MOVIE', 2, (SELECT count(*) FROM shredded), (SELECT v FROM pk_movie), 0, 0),
  ('CUSTOMER', 2, (SELECT count(*) FROM customer), (SELECT v FROM pk_customer), 0, 0),
  ('CUSTSALES', 3, (SELECT count(*) FROM custsales), (SELECT v FROM pk_sales), (SELECT v FROM fk_sales), 0)
) AS t(table_name, seq, "rows", pk_violations, fk_violations, json_violations)
