WITH cp AS (
       SELECT DISTINCT cust_id, loc_lat AS lat, loc_long AS lon FROM customer_contact
       WHERE loc_lat BETWEEN -90 AND 90 AND loc_long BETWEEN -180 AND 180),
     sp AS (
       SELECT DISTINCT pizza_loc_id, lat, lon FROM pizza_location
       WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
     aa AS (SELECT cust_id, count(*) FILTER (WHERE genre_id IN (1, 2, 6, 20, 22)) AS n FROM custsales GROUP BY cust_id),
     profile AS (
       SELECT e.cust_id FROM customer_extension e LEFT JOIN aa ON aa.cust_id = e.cust_id
       WHERE e.age BETWEEN 28 AND 40 AND e.yrs_current_employer < 4 AND e.work_experience > 5
         AND e.yrs_residence < 6 AND e.insuff_funds_incidents > 0 AND coalesce(aa.n, 0) > 25)
SELECT a.cust_id, a.lat, a.lon, count(DISTINCT b.cust_id)::BIGINT AS neighbours
FROM (SELECT * FROM cp WHERE cust_id IN (SELECT cust_id FROM profile)) a, cp b
WHERE 2 * 6371.0088 * asin(sqrt(least(1.0, pow(sin(radians(b.lat - a.lat) / 2), 2)
         + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) <= 100 * 1.609344
GROUP BY a.cust_id, a.lat, a.lon
