"""Apply late-arriving, restated and voided rows to the stored tables."""
