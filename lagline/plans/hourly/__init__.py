"""Jobs on hourly incident counts. The last 50 rows of every series are held out for testing."""
