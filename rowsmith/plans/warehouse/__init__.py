"""The product warehouse: a product table with no primary key, and strategies to stage changes."""
