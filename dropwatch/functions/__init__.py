"""Column expressions: the JSON codec, text helpers, time windows and path rules."""
