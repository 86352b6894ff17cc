"""Row-level data quality checks that split a table into valid rows and tagged rejected rows."""
