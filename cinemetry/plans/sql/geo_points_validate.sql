SELECT cust_id, loc_lat AS lat, loc_long AS lon,
       coalesce(loc_lat IS NOT NULL AND loc_long IS NOT NULL AND loc_lat BETWEEN -90 AND 90
                AND loc_long BETWEEN -180 AND 180, false) AS valid
FROM customer_contact
