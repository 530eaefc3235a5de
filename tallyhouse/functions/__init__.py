"""Column expressions: cleaning, exact rounding, calendar arithmetic and business labels."""
