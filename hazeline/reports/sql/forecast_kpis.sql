SELECT
    count(*) AS forecasted_rows,
    round_even(avg(forecast_absolute_error)::DECIMAL(28, 10), 2)::DOUBLE AS avg_absolute_error
FROM (${forecast_history})
