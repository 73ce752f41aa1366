"""Reports on sales, customers and fleet operations."""
