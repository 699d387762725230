"""I/O for datasets, CSV reports, stored tables and the shared workspace."""
