"""Clustering of member-entered terms, and the search data derived from the clusters."""
