"""Layer jobs, marts and analyses composed from the operators."""
