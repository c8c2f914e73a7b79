"""Machine learning models: matrix factorisation, vector search, ranking and clustering."""
