"""Column expressions shared by the operators: null handling and distribution tails."""
