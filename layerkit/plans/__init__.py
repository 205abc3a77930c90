"""The traveller-arrivals jobs: bronze loads, silver builds, gold aggregates,
quality gates, the layered refresh and the analyses built on its tables."""
