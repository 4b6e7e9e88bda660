"""DataFrame transformations with no persistent side effects."""
