"""Business rules exposed as SQL functions, and reports built on them."""
