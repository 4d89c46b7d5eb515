"""Column expressions for text, dates, banding, probability distributions and name similarity."""
