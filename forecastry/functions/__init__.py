"""Column expressions shared by the operators: calendar grains, keys, sizing."""
