"""Column expressions shared by the operators: date parsing, text cleanup, bodies."""
