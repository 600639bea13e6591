"""DataFrame operators: features, segmentation, topic models, labeling, counting, ranking."""
