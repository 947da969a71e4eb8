"""Sources: the landed tables and the recorded API page responses."""
