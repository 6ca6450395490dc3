"""DataFrame transformations: cleaning, merging, features and reports."""
