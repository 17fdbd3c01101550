"""Analytics: management hierarchies, linked accounts, market baskets and approximate aggregates."""
