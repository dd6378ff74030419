"""Column expressions shared by the operators: windows, exact rounding, text."""
