"""Data quality audits of the sources and build transformations. Audits only report issues and never fail a load."""
