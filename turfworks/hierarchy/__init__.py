"""Role hierarchy analysis: paths from the root role and distances from users to their managers."""
