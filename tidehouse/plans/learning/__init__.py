"""Machine learning queries over browsing data."""
