"""DataFrame transformations. Operators do not read input paths or manage output tables."""
