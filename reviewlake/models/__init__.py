"""Models trained on reviews: prediction, recommendation, reader segmentation, topics and author entity resolution."""
