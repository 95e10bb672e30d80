"""Column expressions for lenient text parsing, UTC calendar arithmetic and geodesy."""
