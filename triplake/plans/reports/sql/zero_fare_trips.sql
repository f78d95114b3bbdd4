SELECT count(*) AS zero_fare_trips FROM yellow_trips WHERE fare_amount = 0
