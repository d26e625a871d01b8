"""Column expressions: text, time and parsing rules shared by operators."""
