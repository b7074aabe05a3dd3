"""Column expressions: text cleaning and typing, byte sizes and JSON fields."""
