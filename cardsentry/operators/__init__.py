"""Operators: DataFrame-to-DataFrame building blocks of the warehouse and the fraud rules."""
