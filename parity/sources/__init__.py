"""Reading table pairs and writing or reading comparison outputs."""
