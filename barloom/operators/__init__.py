"""DataFrame transformations, none of which processes an entire series in a single task."""
