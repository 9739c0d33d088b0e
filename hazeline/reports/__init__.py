"""Dashboard reports derived from the marts: rankings, histories, lookups and KPIs."""
