"""Common listings and totals. Each is a short DataFrame query that can serve as a template for new ones."""
