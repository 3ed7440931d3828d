"""Models trained on play events: similarity, themes, recommendations, segmentation and prediction."""
