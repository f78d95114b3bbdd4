"""Output storage: catalog tables and their layouts, scratch space, and relational databases."""
