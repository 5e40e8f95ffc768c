${gold_feature_store}
