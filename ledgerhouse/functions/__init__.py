"""Column expressions: text cleaning, dates, money and the bank's business rules."""
