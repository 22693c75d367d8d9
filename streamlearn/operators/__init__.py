"""Storage-independent DataFrame transformations and model fitting."""
