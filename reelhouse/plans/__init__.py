"""Catalogue table jobs: prep, silver, gold, analytics, audits and refresh."""
