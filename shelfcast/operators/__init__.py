"""DataFrame transformations that perform no reads or writes themselves."""
