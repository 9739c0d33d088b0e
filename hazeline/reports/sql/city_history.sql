SELECT * FROM (${hourly_history}) WHERE city_name = 'Port Velmora'
