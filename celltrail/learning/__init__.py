"""MLlib classifiers that predict whether a subscriber has a regular workplace."""
