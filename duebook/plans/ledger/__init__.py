"""Statements, repayment matching and checks on individual ledger legs."""
