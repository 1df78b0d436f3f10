"""Jobs and named reports composed from the operators."""
