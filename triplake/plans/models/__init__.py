"""Models built from trip data: tariffs, durations, tips, demand, and the zone network."""
