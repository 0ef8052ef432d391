SELECT * FROM custsales
WHERE day_id >= TIMESTAMP '2020-11-01' AND day_id < TIMESTAMP '2021-01-01'
