"""Reading and writing: input tables, vendor downloads, landing folders, exports and results."""
