"""Features and labels beyond the standard gold tables. All are point-in-time correct as of each row's date."""
