"""Column expressions: board time text, zone-correct dates, flight keys."""
