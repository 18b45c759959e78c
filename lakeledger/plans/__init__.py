"""Layer builds: bronze, staging, silver, gold, reports and checks."""
