"""Jobs: the change-capture pipeline and the reports built on it."""
