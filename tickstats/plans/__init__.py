"""Jobs: batch queries over stored tables and the live streaming jobs."""
