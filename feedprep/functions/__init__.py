"""Column expressions shared by the feeds: dates, text and calendar parsing."""
