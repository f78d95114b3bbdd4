"""Trip reports: routes, daily volumes, distances, revenue, tips and approximate aggregates."""
