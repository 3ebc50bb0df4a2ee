"""DataFrame transformations: ordering, profiling, cleaning, feature engineering and scaling."""
