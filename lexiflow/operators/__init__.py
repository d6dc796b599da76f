"""DataFrame operators: segmentation, filtering, counting, ranking, joins and similarity."""
