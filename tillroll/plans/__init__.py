"""Jobs that run the operators over a folder of stored tables."""
