"""DataFrame operators: features, seeding, nearest-centroid assignment, aggregates, relocation."""
