"""DataFrame-to-DataFrame transformations. Each processes all series at once."""
