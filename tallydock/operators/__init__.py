"""DataFrame transformations. Each processes multiple feeds, files, sites and dates in one batch."""
