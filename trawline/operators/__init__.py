"""DataFrame transformations for the crawler and the search engine."""
