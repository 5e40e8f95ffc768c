"""Models trained on the feature store with Spark ML.

Fitting saves the model, by default to shared scratch space, and returns the saved copy, so that immediate and
later scoring use the same model.
"""
