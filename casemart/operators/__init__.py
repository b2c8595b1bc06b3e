"""DataFrame-to-DataFrame transformations, independent of the warehouse's storage layout."""
