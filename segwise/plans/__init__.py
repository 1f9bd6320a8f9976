"""Jobs: each function reads stored tables from a data folder and returns the
result DataFrame of one business question, built from the operators."""
