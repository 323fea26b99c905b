"""Column expressions for geometry, canonical string formatting, date arithmetic and unit conversion."""
