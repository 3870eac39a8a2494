"""DataFrame operators that scale to many series or a single very long series."""
