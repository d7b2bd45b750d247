"""Column functions for text, decimals and parsing."""
