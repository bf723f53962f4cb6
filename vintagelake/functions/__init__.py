"""Column expressions shared by the operators: value parsing, NaN-aware
comparisons, rounding and per-group latest-row selection."""
