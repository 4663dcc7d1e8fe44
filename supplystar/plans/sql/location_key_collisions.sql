SELECT location_id, count(*) AS tuples FROM core_location GROUP BY location_id HAVING count(*) >= 2
