${silver_attributes}
