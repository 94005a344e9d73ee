"""Column expressions: hashing, time parsing, text cleaning and numeric transforms (no Python UDFs)."""
