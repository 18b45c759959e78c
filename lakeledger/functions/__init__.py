"""Column-level rules, each a function from Columns to a Column of built-in expressions."""
