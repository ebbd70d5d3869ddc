"""Views have no data files to copy or register, so they are recreated in dependency order."""
