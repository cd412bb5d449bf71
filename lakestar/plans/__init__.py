"""The warehouse's plans: silver, gold, analyses, reports, quality checks, estimates,
clusters, extract plans, and the warehouse with its refresh."""
