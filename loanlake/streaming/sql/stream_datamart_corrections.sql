${datamart_correction_run}
