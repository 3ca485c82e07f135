"""Column expressions: cleaning, parsing, money and date rules."""
