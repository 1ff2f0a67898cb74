"""PII detection and masking, using fixed patterns and a trained character-level tagger."""
