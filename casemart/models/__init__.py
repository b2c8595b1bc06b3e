"""Models trained on the reviews. Each is fitted on its full training set and persisted to score later loads."""
