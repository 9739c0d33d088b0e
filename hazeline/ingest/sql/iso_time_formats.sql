-- A time without and with seconds.
['%Y-%m-%dT%H:%M', '%Y-%m-%dT%H:%M:%S']
