"""Reports built on the expense fact table and the insurer dimension table."""
