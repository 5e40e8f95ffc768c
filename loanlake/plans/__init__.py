"""The pipeline from the four sources through the bronze, silver and gold layers to the training set."""
