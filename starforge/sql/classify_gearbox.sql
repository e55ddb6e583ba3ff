-- Gearbox class of each distinct new-price title by ordered, case-sensitive keyword tests.
SELECT car_model,
       CASE
         WHEN contains(car_model, 'A/T') OR contains(car_model, 'Automatic')
           OR contains(car_model, 'Automtic') OR contains(car_model, 'AT') THEN 'Automatic'
         WHEN contains(car_model, 'Manual' || chr(8207)) OR contains(car_model, 'manual' || chr(8207))
           OR contains(car_model, 'Manual') OR contains(car_model, 'M/T') THEN 'Manual'
         ELSE 'Unknown'
       END AS gear_box_type,
       CAST(count(*) AS BIGINT) AS rows
FROM new_price_feed
WHERE car_model IS NOT NULL
GROUP BY car_model
