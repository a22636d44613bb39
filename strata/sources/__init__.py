"""Reading inputs: whole tables, appended rows and landed CSV files."""
