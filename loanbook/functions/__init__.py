"""Column expressions: text typing, delinquency measures and the month calendar."""
