"""Machine learning for catalogue curation: subject suggestions, topics and duplicate person detection."""
