"""DataFrame transformations. They may checkpoint, but never write to a store."""
