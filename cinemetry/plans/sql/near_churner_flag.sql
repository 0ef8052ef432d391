WITH cp AS (
       SELECT DISTINCT cust_id, loc_lat AS lat, loc_long AS lon FROM customer_contact
       WHERE loc_lat BETWEEN -90 AND 90 AND loc_long BETWEEN -180 AND 180),
     sp AS (
       SELECT DISTINCT pizza_loc_id, lat, lon FROM pizza_location
       WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
     churners AS (
       SELECT cust_id FROM (SELECT cust_id, (2020 * 12 + 12) - (year(day_id) * 12 + month(day_id)) + 1 AS m FROM custsales)
       GROUP BY cust_id
       HAVING count(*) FILTER (WHERE m = 1) = 0 AND count(*) FILTER (WHERE m = 3) > 0
          AND count(*) FILTER (WHERE m = 4) > 0 AND count(*) FILTER (WHERE m = 5) > 0
          AND count(*) FILTER (WHERE m = 6) > 0 AND count(*) FILTER (WHERE m = 7) > 0
          AND count(*) FILTER (WHERE m = 8) > 0),
     near AS (
       SELECT DISTINCT a.cust_id
       FROM cp a, (SELECT * FROM cp WHERE cust_id IN (SELECT cust_id FROM churners)) b
       WHERE a.cust_id <> b.cust_id AND 2 * 6371.0088 * asin(sqrt(least(1.0, pow(sin(radians(b.lat - a.lat) / 2), 2)
         + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) <= 1.609344)
SELECT DISTINCT cp.cust_id, cp.cust_id IN (SELECT cust_id FROM near) AS near_churner FROM cp
