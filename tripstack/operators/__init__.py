"""DataFrame -> DataFrame transformations of the trip pipeline."""
