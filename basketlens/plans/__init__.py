"""Plans: the cleaning rule sets, the reports, and the jobs that chain them."""
