"""Data quality checks for deliveries and the warehouse. Checks flag rows and never silently repair them."""
