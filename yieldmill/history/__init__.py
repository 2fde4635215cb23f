"""Time series per code: adjusted values, lookups, daily and monthly closes, and calendar alignment."""
