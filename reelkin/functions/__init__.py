"""Column expressions: scores, field parsing, titles, genres and UTC dates."""
