"""Analytics built on the marts: trends, pollutant profiles, alert impact, forecast comparison and what-if analysis."""
