"""Column expressions: strict parsing, outcome flags and KPI measures."""
