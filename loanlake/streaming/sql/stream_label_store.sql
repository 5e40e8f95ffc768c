${gold_label_store}
