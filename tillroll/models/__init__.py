"""Market basket analysis, record linkage, segmentation, predictions and recommendations."""
