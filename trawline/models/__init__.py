"""Classifiers trained on the crawl history and the search log."""
