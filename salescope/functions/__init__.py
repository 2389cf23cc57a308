"""Column expressions shared by the operators: parsing of dirty text and display text."""
