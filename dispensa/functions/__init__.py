"""Column expressions: decoding, exact rounding, fingerprints, working minutes."""
