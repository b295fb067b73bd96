"""Read input tables and write results to shared storage."""
