"""Reading export folders and stored tables; writing and publishing tables."""
