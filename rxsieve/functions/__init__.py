"""Column expressions: each rule, measure and conversion is defined here once."""
