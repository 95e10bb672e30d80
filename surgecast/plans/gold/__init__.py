"""The gold feature table and its component features."""
