"""Daily and monthly observations of every loan, derived from the ledger and the loan terms."""
