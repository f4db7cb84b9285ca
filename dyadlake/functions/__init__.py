"""Column expressions for game rules, labels and strict JSON parsing."""
