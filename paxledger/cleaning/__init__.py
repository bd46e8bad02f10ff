"""Parse and validate raw feed lines into typed rows and rejected records."""
