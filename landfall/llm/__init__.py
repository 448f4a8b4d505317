"""Jobs that prepare training data from document, page and embedding tables."""
