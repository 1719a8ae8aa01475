"""Column expressions for reading text by field position: splitting, number rules, tokenising."""
