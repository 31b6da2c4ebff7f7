"""Wide tables of loan applications, built from their key/value attributes and event log."""
