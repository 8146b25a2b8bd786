"""Text corpus preparation for language model training: cleaning, deduplication, scoring, mixing and tokenization."""
