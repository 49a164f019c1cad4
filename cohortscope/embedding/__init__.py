"""Dimensionality reduction for cohorts: PCA, nearest-neighbour graphs and t-SNE embeddings."""
