"""Where data comes from and goes: stored tables, delivered CSV lines and files, table sinks."""
