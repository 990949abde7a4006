"""Column expressions: date text, price phrases, tokens, similarity, ordered lists."""
