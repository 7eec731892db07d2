"""Column expressions: units, indices, rules, projections and point-in-polygon tests."""
