"""DataFrame transformations. They write only scratch data."""
