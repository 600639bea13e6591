"""Column expressions: tokens, lines, words, label codes, JSON documents, vectors."""
