"""Column -> Column functions: text cleanup, parsers and metric helpers."""
