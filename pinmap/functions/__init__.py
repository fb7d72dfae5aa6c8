"""Column expressions: parsing, text, grids, calendar periods and planar geometry."""
