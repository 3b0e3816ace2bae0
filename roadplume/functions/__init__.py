"""Column expressions: calendar, traffic, geometry, projection and coordinate systems."""
