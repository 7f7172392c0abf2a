"""DataFrame-to-DataFrame transformations, independent of any storage path."""
