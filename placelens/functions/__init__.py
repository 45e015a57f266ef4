"""Column expressions shared by the jobs: number reading, literal-text parsing,
text tokens, street patterns, request URLs and name similarity."""
