"""Clean the sources and build the star schema's two dimensions and fact table."""
