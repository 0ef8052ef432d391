WITH aa AS (SELECT cust_id, count(*) FILTER (WHERE genre_id IN (1, 2, 6, 20, 22)) AS n FROM custsales GROUP BY cust_id),
     risk AS (
       SELECT e.cust_id FROM customer_extension e JOIN aa ON aa.cust_id = e.cust_id
       WHERE e.age BETWEEN 28 AND 40 AND e.yrs_current_employer < 4 AND e.work_experience > 5
         AND e.yrs_residence < 6 AND e.insuff_funds_incidents > 0 AND aa.n > 25),
     pairs AS (
       SELECT c.cust_id, s.pizza_loc_id, s.chain, s.address, s.city, s.state,
              2 * 6371.0088 * asin(sqrt(least(1.0, pow(sin(radians(s.lat - c.loc_lat) / 2), 2)
                + cos(radians(c.loc_lat)) * cos(radians(s.lat)) * pow(sin(radians(s.lon - c.loc_long) / 2), 2)))) AS d
       FROM customer_contact c JOIN risk USING (cust_id) JOIN pizza_location s ON s.state = c.state_province
       WHERE c.loc_lat BETWEEN -90 AND 90 AND c.loc_long BETWEEN -180 AND 180
         AND s.lat BETWEEN -90 AND 90 AND s.lon BETWEEN -180 AND 180),
     best AS (
       SELECT * FROM pairs WHERE d <= 10
       QUALIFY row_number() OVER (PARTITION BY cust_id ORDER BY d, pizza_loc_id) = 1),
     person AS (
       SELECT * FROM customer_contact
       QUALIFY row_number() OVER (PARTITION BY cust_id ORDER BY last_name DESC NULLS LAST, first_name DESC NULLS LAST,
                                  email DESC NULLS LAST) = 1)
SELECT b.cust_id, p.first_name, p.last_name, p.email, b.pizza_loc_id, b.chain, b.address, b.city, b.state,
       round(b.d, 1) AS distance_km
FROM best b JOIN person p USING (cust_id)
