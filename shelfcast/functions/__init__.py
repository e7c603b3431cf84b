"""Column expressions for raw value parsing, date handling and planning formulas."""
