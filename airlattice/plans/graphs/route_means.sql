SELECT year, carrier, source AS origin, target AS destination, airline, joined_rows,
       miles AS mean_miles, fare AS mean_fare
FROM routes JOIN carriers USING (carrier)
