"""Analytics reports on players, revenue and tournaments."""
