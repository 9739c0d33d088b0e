-- The rest of a strftime call that shows a UTC time as reports do.
AT TIME ZONE 'UTC' AT TIME ZONE 'America/Denver', '%Y-%m-%d %H:%M MT'
