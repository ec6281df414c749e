"""Business reports. Each sales line is counted exactly once, even when a dimension has duplicate keys."""
