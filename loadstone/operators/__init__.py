"""See the package docstring of loadstone."""
