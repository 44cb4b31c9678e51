"""Generic relational building blocks composed by the warehouse models."""
