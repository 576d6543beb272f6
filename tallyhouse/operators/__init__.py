"""Domain-independent DataFrame operators for ordering, merging and graph traversal."""
