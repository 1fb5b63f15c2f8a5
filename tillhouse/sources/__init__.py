"""Storage access for persisted tables, the landing folder and scratch space."""
