"""DataFrame-to-DataFrame transformations that perform no writes and work with any data source."""
