SELECT * FROM (${active_cities}) WHERE country = 'United States'
