"""Reports and analyses composed from the operators, independent of storage paths."""
