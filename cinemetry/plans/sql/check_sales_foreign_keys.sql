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
     refs AS (
       SELECT 'movie_id' AS ref, movie_id AS key_value FROM custsales
       WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM shredded WHERE movie_id IS NOT NULL)
       UNION ALL
       SELECT 'cust_id', cust_id FROM custsales
       WHERE cust_id IS NOT NULL AND cust_id NOT IN (
         SELECT c.cust_id FROM customer_contact c JOIN customer_extension e ON c.cust_id = e.cust_id
         WHERE c.cust_id IS NOT NULL)
       UNION ALL
       SELECT 'genre_id', genre_id FROM custsales
       WHERE genre_id IS NOT NULL AND genre_id NOT IN (SELECT genre_id FROM genre WHERE genre_id IS NOT NULL))
SELECT ref, key_value, count(*)::BIGINT AS n FROM refs GROUP BY ref, key_value
