"""Jobs: each function takes a session and the folder holding the input tables."""
