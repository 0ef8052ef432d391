WITH cp AS (
       SELECT DISTINCT cust_id, loc_lat AS lat, loc_long AS lon, state_province FROM customer_contact
       WHERE loc_lat BETWEEN -90 AND 90 AND loc_long BETWEEN -180 AND 180),
     sp AS (
       SELECT DISTINCT pizza_loc_id, lat, lon, state FROM pizza_location
       WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
     pairs AS (
       SELECT a.cust_id, a.lat, a.lon, a.state_province, b.pizza_loc_id, 2 * 6371.0088 * asin(sqrt(least(1.0, pow(sin(radians(b.lat - a.lat) / 2), 2)
         + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS d
       FROM cp a JOIN sp b ON a.state_province = b.state)
SELECT cust_id, lat, lon, pizza_loc_id, round(d, 1) AS distance_km
FROM pairs WHERE d <= 10
QUALIFY row_number() OVER (PARTITION BY cust_id, lat, lon, state_province ORDER BY d, pizza_loc_id) = 1
