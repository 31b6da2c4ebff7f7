"""Generic DataFrame operators with no lending-specific logic. Each processes all keys at once."""
