"""Domain-independent DataFrame operators for any star schema."""
