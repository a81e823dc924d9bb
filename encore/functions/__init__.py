"""Column expressions: dates, locations, wire fields and JSON event fields."""
