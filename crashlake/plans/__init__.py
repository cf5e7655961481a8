"""The road-accident pipeline composed from the generic operators: bronze, silver, the
involvement bridge, the serving datasets, dashboard queries, analyses and checks."""
