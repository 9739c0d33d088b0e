"""Load the raw tables from landed feed responses, flat deliveries and the request log."""
