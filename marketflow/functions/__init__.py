"""Column expressions shared by the operators: signals, safe ratios, UTC dates, formatting."""
