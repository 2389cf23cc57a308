"""Text-corpus operators for preparing language-model training data: filtering, near-duplicate
joins, pseudonyms, mixing, tokenization and vector search. Nothing else in the library
imports this package."""
