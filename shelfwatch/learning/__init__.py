"""Machine learning models for text that fixed rules and keyword lists do not cover."""
