"""Jobs: each reads the raw tables below a root folder and returns its result."""
