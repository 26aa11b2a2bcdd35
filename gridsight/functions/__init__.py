"""Column expressions: parsing, cleaning, keys, ratios, category rules and labels."""
