"""Jobs that load, refresh, test and repair the retail tables."""
